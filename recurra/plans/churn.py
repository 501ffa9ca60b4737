"""Churn summary.

The wide monthly revenue bridge (beginning, churn, downsell, upsell, ...)
turned long, one row per month and category, summed across all other
dimensions, with trailing 3-, 12- and prior-12-month masks.

Plan: ``Scan -> Filter -> Expand -> partial HashAggregate -> Exchange ->
final HashAggregate -> Project``.  One shuffle, of at most
(months x categories x partitions) partial sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import parse_report_date
from recurra.operators.filters import filter_trailing_months
from recurra.operators.periods import trailing_window_measures, with_period_end
from recurra.operators.reshape import BRIDGE_METRICS, sum_by_period_category, unpivot_metrics

SUMMARY_MONTHS = 25


def _param_text(value: str | dt.date) -> str:
    return value if isinstance(value, str) else parse_report_date(value).strftime("%Y%m%d")


def churn_summary_from_long(long_rows: DataFrame, start: str | dt.date, end: str | dt.date,
                            months: int = SUMMARY_MONTHS) -> DataFrame:
    """Summary over rows already in ``(period_start_date, category, value)`` form."""
    kept = filter_trailing_months(long_rows, "period_start_date", end, months)
    summed = sum_by_period_category(kept)
    masked = trailing_window_measures(summed, end)
    return with_period_end(masked.withColumns({
        "End_Date": F.lit(_param_text(end)),
        "Start_Date": F.lit(_param_text(start)),
    })).select("period_start_date", "category", "value", "value_3_month", "value_12_month",
               "value_13_month", "End_Date", "Start_Date", "last_day_of_the_month")


def churn_summary(bridge: DataFrame, start: str | dt.date, end: str | dt.date,
                  metrics: Sequence[tuple[str, str]] = BRIDGE_METRICS,
                  months: int = SUMMARY_MONTHS) -> DataFrame:
    """One row per month and category of the wide ``bridge``.

    ``start`` is only echoed (``Start_Date``); the window is anchored on ``end``.
    The date filter runs before the unpivot so it reaches the scan.
    """
    kept = filter_trailing_months(bridge, "period_start_date", end, months)
    long_rows = unpivot_metrics(kept, ["period_start_date"], metrics)
    return churn_summary_from_long(long_rows, start, end, months)
