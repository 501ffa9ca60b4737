"""Actual against budget.

Every actual-and-budget row keeps its dimensions; its raw ``actual``,
``fxsubactual`` and ``budget`` are replaced by sixteen masked measures: the
report month (the calendar month of ``end``) and year to date (``start`` to
``end``), this year and last, for actual, subsidiary-currency actual,
actual restated at a single budget rate, and budget.

Plan: one scan and one projection; no shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.operators.periods import HOME_CURRENCY, budget_measure_columns, restate_at_budget_rate
from recurra.operators.reshape import require_columns

RAW_MEASURES = ("actual", "fxsubactual", "budget")


def actual_vs_budget(df: DataFrame, start: str | dt.date, end: str | dt.date,
                     budget_fxrate: Decimal | float, home: str = HOME_CURRENCY,
                     period: str = "period_start_date",
                     currency: str = "subsidiary_base_currency") -> DataFrame:
    """Pass-through columns, then the eight measures for this year and eight for last."""
    require_columns(df, [period, currency, *RAW_MEASURES], "actual_vs_budget")
    passthrough = [c for c in df.columns if c.lower() not in RAW_MEASURES]
    measures = budget_measure_columns(start, end, budget_fxrate, period, currency, home)
    return df.select(*passthrough, *[expr.alias(name) for name, expr in measures])


def budget_rate_restatement(df: DataFrame, budget_fxrate: Decimal | float, home: str = HOME_CURRENCY,
                            currency: str = "subsidiary_base_currency") -> DataFrame:
    """Adds ``budgetfx_converting_null`` and ``budgetfx_keeping_null``.

    The two differ only on a NULL currency, mirroring the month and the
    year-to-date columns of :func:`actual_vs_budget`.
    """
    require_columns(df, ["fxsubactual", currency], "budget_rate_restatement")
    fx, cur = F.col("fxsubactual"), F.col(currency)
    return df.withColumns({
        "budgetfx_converting_null": restate_at_budget_rate(fx, cur, budget_fxrate, home, True),
        "budgetfx_keeping_null": restate_at_budget_rate(fx, cur, budget_fxrate, home, False),
    })
