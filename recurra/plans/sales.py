"""Sales year over year.

Sales rows of a date range, and rows of the same range one year earlier,
stacked.  Each row carries current-year and previous-year copies of its
revenue and cost; the other year's copy is 0, so a dashboard can total either
year by plain summing.

Plan: two range-filtered scans (filters pushed into Parquet) and a union.
No shuffle.  Two scans rather than one scan with ``OR``: a row in both ranges
(when the range is longer than a year) must appear twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.operators.filters import filter_date_range, filter_prior_year
from recurra.operators.reshape import require_columns, stack_periods, tag_period_measures

SALES_MEASURES = ("revenue_amount", "cogs_amount")


def sales_year_over_year(sales: DataFrame, start: str | dt.date, end: str | dt.date,
                         date: str = "trandate",
                         measures: Sequence[str] = SALES_MEASURES) -> DataFrame:
    """All input columns, then ``current_year_``/``previous_year_`` copies of each measure."""
    require_columns(sales, [date, *measures], "sales_year_over_year")
    current = tag_period_measures(filter_date_range(sales, date, start, end), measures, "current")
    prior = tag_period_measures(filter_prior_year(sales, date, start, end), measures, "previous")
    return stack_periods(current, prior)


def sales_range_slices(sales: DataFrame, start: str | dt.date, end: str | dt.date,
                       date: str = "trandate") -> DataFrame:
    """The two slices the report stacks, labelled ``current`` and ``previous``."""
    current = filter_date_range(sales, date, start, end).select(F.lit("current").alias("slice"), "*")
    prior = filter_prior_year(sales, date, start, end).select(F.lit("previous").alias("slice"), "*")
    return stack_periods(current, prior)


def sales_by_product(tagged: DataFrame, product: Sequence[str]) -> DataFrame:
    """Totals of :func:`sales_year_over_year` rows per ``product`` columns: both years' amounts, margins and revenue growth.

    NULL amounts are ignored.  Growth is a fraction of the previous year's revenue, NULL when that is 0.
    """
    names = [f"{year}_year_{measure}" for measure in SALES_MEASURES for year in ("current", "previous")]
    out = tagged.groupBy(*product).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in names])
    for year in ("current", "previous"):
        margin = F.col(f"{year}_year_revenue_amount") - F.col(f"{year}_year_cogs_amount")
        out = out.withColumn(f"{year}_year_margin", margin.cast("decimal(28,2)"))
    was = F.col("previous_year_revenue_amount").cast("double")
    return out.withColumn("revenue_growth", (F.col("current_year_revenue_amount").cast("double") - was) / F.nullif(was, F.lit(0.0)))
