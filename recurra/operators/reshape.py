"""Projections, reshaping and stacking.

All are narrow transformations except :func:`sum_by_period_category`, which
aggregates with a map-side partial sum before its single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labels of the monthly revenue bridge metrics, in report order, with the
# wide column each one reads.  The labels are output data: keep the spelling.
BRIDGE_METRICS: tuple[tuple[str, str], ...] = (
    ("01-Begining", "Beginning_revenue"),
    ("02-Churn", "Churn"),
    ("03-Downsell", "Downsell"),
    ("04-Upsell", "Upsell"),
    ("05-Net Retention in Month", "Net_Retention_In_Month"),
    ("06-New Customer Revenue", "New_Customers"),
    ("07-Ending MRR", "Ending_MRR"),
    ("08-Percentage_Net_Retention_In_Month", "Percentage_Net_Retention_In_Month"),
    ("09-Cloudli Usage Revenue", "Usage_Revenue"),
    ("10-CMV Pass Through Items", "VBS_amount"),
    ("11-Borrowing Base Revenue", "Borrowing_Base_Revenue"),
)


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")


def project_report(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    """Select ``(name, expression)`` pairs in order: renames, constants, derived values."""
    return df.select(*[expr.alias(name) for name, expr in columns])


def tag_period_measures(df: DataFrame, measures: Sequence[str], side: str) -> DataFrame:
    """Keep all columns; add ``current_year_<m>`` and ``previous_year_<m>`` per measure.

    The copy of ``side`` (``"current"`` or ``"previous"``) holds the measure,
    the other copy holds 0 of the same type.
    """
    if side not in ("current", "previous"):
        raise ValueError("side must be 'current' or 'previous'")
    require_columns(df, measures, "tag_period_measures")
    types = dict(df.dtypes)
    added = {}
    for m in measures:
        value = F.col(m)
        zero = F.lit(0).cast(types[m])
        added[f"current_year_{m}"] = value if side == "current" else zero
        added[f"previous_year_{m}"] = zero if side == "current" else value
    # Output order: for each measure, current then previous.
    ordered = {name: added[name] for m in measures
               for name in (f"current_year_{m}", f"previous_year_{m}")}
    return df.withColumns(ordered)


def drop_raw_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """All columns except ``measures``, which must exist."""
    require_columns(df, measures, "drop_raw_measures")
    return df.drop(*measures)


def unpivot_metrics(df: DataFrame, ids: Sequence[str],
                    metrics: Sequence[tuple[str, str]] = BRIDGE_METRICS,
                    label: str = "category", value: str = "value") -> DataFrame:
    """One ``(label, value)`` row per input row and metric; NULL values are kept.

    ``metrics`` pairs an output label with the wide column it reads.  Runs as a
    single ``Expand`` inside the scan's stage: no shuffle.
    """
    require_columns(df, [c for _, c in metrics], "unpivot_metrics")
    renamed = df.select(*ids, *[F.col(c).alias(lbl) for lbl, c in metrics])
    return renamed.unpivot(list(ids), [lbl for lbl, _ in metrics], label, value)


def sum_by_period_category(df: DataFrame, period: str = "period_start_date",
                           category: str = "category", value: str = "value") -> DataFrame:
    """``SUM(value)`` per period and category; an all-NULL group sums to NULL."""
    return df.groupBy(period, category).agg(F.sum(value).alias(value))


def order_by_period(df: DataFrame) -> DataFrame:
    """Report order, for display: ascending period, then category, with ``position`` from 1 as first column.

    Meant for summaries of a few rows per month, which one task numbers.
    """
    place = F.row_number().over(Window.orderBy("period_start_date", "category"))
    return df.select(place.alias("position"), *df.columns).orderBy("position")


def stack_periods(current: DataFrame, prior: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    return current.unionByName(prior)
