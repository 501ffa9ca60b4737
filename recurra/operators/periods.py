"""Period masks and currency restatement.

A masked measure keeps every row: it is the measure when the row's period
lies in the window and 0 otherwise (also when the period is NULL).  A NULL
measure inside the window stays NULL.  All masks are projections: no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import date_lit, month_start, months_before

# Home currency code of the budget report (not the ISO code).
HOME_CURRENCY = "CAN"


def _masked(value: Column, test: Column) -> Column:
    return F.when(test, value).otherwise(F.lit(0))


def in_report_month(period: Column, end: str | dt.date) -> Column:
    """The period lies in the calendar month of ``end``.

    Written as a range on the raw column so the test stays pushable.
    """
    first = month_start(date_lit(end))
    return period.between(first, F.last_day(first))


def in_prior_year_month(period: Column, end: str | dt.date) -> Column:
    first = F.add_months(month_start(date_lit(end)), -12)
    return period.between(first, F.last_day(first))


def in_range(period: Column, start: str | dt.date, end: str | dt.date, years_back: int = 0) -> Column:
    return period.between(months_before(start, 12 * years_back), months_before(end, 12 * years_back))


def restate_at_budget_rate(fxsubactual: Column, currency: Column, rate: Decimal | float,
                           home: str = HOME_CURRENCY, convert_null: bool = True) -> Column:
    """``fxsubactual`` in the home currency, else times ``rate``.

    ``convert_null`` decides a NULL currency: converted when true (the test is
    "currency equals home"), kept when false (the test is "currency differs").
    """
    rate_lit = F.lit(Decimal(str(rate)))
    if convert_null:
        return F.when(currency == F.lit(home), fxsubactual).otherwise(fxsubactual * rate_lit)
    return F.when(currency != F.lit(home), fxsubactual * rate_lit).otherwise(fxsubactual)


def report_month_measures(df: DataFrame, measures: Sequence[str], end, prefix: str = "previous_month_",
                          period: str = "period_start_date") -> DataFrame:
    test = in_report_month(F.col(period), end)
    return df.withColumns({f"{prefix}{m}": _masked(F.col(m), test) for m in measures})


def year_to_date_measures(df: DataFrame, measures: Sequence[str], start, end, prefix: str = "year_to_date_",
                          period: str = "period_start_date") -> DataFrame:
    test = in_range(F.col(period), start, end)
    return df.withColumns({f"{prefix}{m}": _masked(F.col(m), test) for m in measures})


def prior_year_month_measures(df: DataFrame, measures: Sequence[str], end, prefix: str = "ly_previous_month_",
                              period: str = "period_start_date") -> DataFrame:
    test = in_prior_year_month(F.col(period), end)
    return df.withColumns({f"{prefix}{m}": _masked(F.col(m), test) for m in measures})


def prior_year_to_date_measures(df: DataFrame, measures: Sequence[str], start, end,
                                prefix: str = "ly_year_to_date_", period: str = "period_start_date") -> DataFrame:
    test = in_range(F.col(period), start, end, years_back=1)
    return df.withColumns({f"{prefix}{m}": _masked(F.col(m), test) for m in measures})


def budget_measure_columns(start, end, rate, period: str = "period_start_date",
                           currency: str = "subsidiary_base_currency",
                           home: str = HOME_CURRENCY) -> list[tuple[str, Column]]:
    """The sixteen masked measures of the actual-against-budget report, in order.

    Month columns convert a NULL currency; year-to-date columns do not.
    """
    p = F.col(period)
    actual, fxsub, budget = F.col("actual"), F.col("fxsubactual"), F.col("budget")
    cur = F.col(currency)
    month_fx = restate_at_budget_rate(fxsub, cur, rate, home, convert_null=True)
    ytd_fx = restate_at_budget_rate(fxsub, cur, rate, home, convert_null=False)
    out = []
    for prefix, month_test, ytd_test in (
        ("", in_report_month(p, end), in_range(p, start, end)),
        ("ly_", in_prior_year_month(p, end), in_range(p, start, end, years_back=1)),
    ):
        out += [
            (f"{prefix}previous_month_actual", _masked(actual, month_test)),
            (f"{prefix}previous_month_fxsubactual", _masked(fxsub, month_test)),
            (f"{prefix}previous_month_actual_budgetfx", _masked(month_fx, month_test)),
            (f"{prefix}year_to_date_actual", _masked(actual, ytd_test)),
            (f"{prefix}year_to_date_fxsubactual", _masked(fxsub, ytd_test)),
            (f"{prefix}year_to_date_actual_budgetfx", _masked(ytd_fx, ytd_test)),
            (f"{prefix}previous_month_budget", _masked(budget, month_test)),
            (f"{prefix}year_to_date_budget", _masked(budget, ytd_test)),
        ]
    return out


def trailing_window_measures(df: DataFrame, end, value: str = "value",
                             period: str = "period_start_date") -> DataFrame:
    """``value_3_month``, ``value_12_month`` and ``value_13_month`` masks.

    The last is the twelve months before the last twelve; a period dated
    exactly twelve months before ``end`` counts in both twelve-month columns.
    """
    p, v, e = F.col(period), F.col(value), date_lit(end)
    return df.withColumns({
        "value_3_month": _masked(v, p.between(months_before(end, 3), e)),
        "value_12_month": _masked(v, p.between(months_before(end, 12), e)),
        "value_13_month": _masked(v, p.between(months_before(end, 24), months_before(end, 12))),
    })


def with_period_end(df: DataFrame, period: str = "period_start_date",
                    name: str = "last_day_of_the_month") -> DataFrame:
    return df.withColumn(name, F.last_day(F.col(period)))
