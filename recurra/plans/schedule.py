"""Recognition schedule and contract reports.

Deferred revenue still to be recognized, how timely planned revenue was
posted, elements whose plans do not add up, and contract renewal outcomes.
Each aggregates the large side (plans, headers) before any join, and looks
dates up in the fixed accounting calendar through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.joins import BROADCAST_ROW_LIMIT, left_lookup
from recurra.operators.lineage import ACTUAL_PLAN
from recurra.sources.tables import load_table


def _periods(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    return load_table(spark, source, "fiscal_periods").select(
        F.col("internal_id").alias(f"{prefix}id"), F.col("period_start_date").alias(f"{prefix}start"),
        F.col("period_end_date").alias(f"{prefix}end"))


def deferred_revenue_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Actual plan amounts not yet posted, per planned period."""
    plans = load_table(spark, source, "rev_plans")
    pending = plans.where((F.col("revenue_plan_type") == ACTUAL_PLAN) & F.col("posting_period_id").isNull())
    grouped = pending.groupBy("planned_period_id").agg(
        F.count(F.lit(1)).alias("plan_rows"), F.countDistinct("internal_id").alias("plans"),
        F.sum("amount_line_level").alias("amount_total"))
    dated = left_lookup(grouped, _periods(spark, source, "p_"), [("planned_period_id", "p_id")],
                        broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=("planned_period_id",))
    return dated.select("planned_period_id", F.col("p_end").alias("planned_period_end_date"), "plan_rows",
                        "plans", "amount_total")


def posting_timeliness_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per posting month: planned revenue posted on time, late or early."""
    plans = load_table(spark, source, "rev_plans")
    posted = plans.where((F.col("revenue_plan_type") == ACTUAL_PLAN) & F.col("posting_period_id").isNotNull())
    # Aggregate first: the calendar lookups then touch one row per period pair.
    pairs = posted.groupBy("planned_period_id", "posting_period_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_line_level").alias("amount"))
    pairs = left_lookup(pairs, _periods(spark, source, "pl_"), [("planned_period_id", "pl_id")],
                        how="inner", broadcast_rows=BROADCAST_ROW_LIMIT)
    pairs = left_lookup(pairs, _periods(spark, source, "po_"), [("posting_period_id", "po_id")],
                        how="inner", broadcast_rows=BROADCAST_ROW_LIMIT)
    timing = (F.when(F.col("pl_start") == F.col("po_start"), "on_time")
              .when(F.col("po_start") > F.col("pl_start"), "late").otherwise("early"))
    return (pairs.groupBy("posting_period_id", F.col("po_start").alias("posting_period_start"), timing.alias("timing"))
            .agg(F.sum("rows").cast("long").alias("plan_rows"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount_total"))
            .select("posting_period_id", "posting_period_start", "timing", "plan_rows", "amount_total"))


def recognition_recalculation(spark: SparkSession, source: str) -> DataFrame:
    """Each element's sales amount spread evenly over the days of its term, per month, beside what its Actual plans schedule.

    Elements without a rate, without both dates or with a term that ends before it
    starts are left out.
    """
    elements = load_table(spark, source, "rev_elements").where(
        F.col("exchange_rate").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    month = F.col("month_start")
    months = elements.select(
        F.col("internal_id").alias("element_id"), "start_date", "end_date", (F.col("sales_amount") * F.col("exchange_rate")).cast("double").alias("sold"),
        F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    days = F.datediff(F.least("end_date", F.last_day(month)), F.greatest("start_date", month)) + 1
    expected = months.select("element_id", "month_start", (F.col("sold") * days / (F.datediff("end_date", "start_date") + 1)).alias("expected"),
                             F.lit(None).cast("decimal(18,2)").alias("planned"))
    plans = load_table(spark, source, "rev_plans").where(F.col("revenue_plan_type") == ACTUAL_PLAN)
    dated = left_lookup(plans.select("created_from_id", "planned_period_id", "amount_line_level"), _periods(spark, source, "p_"),
                        [("planned_period_id", "p_id")], how="inner", broadcast_rows=BROADCAST_ROW_LIMIT)
    planned = dated.join(elements, F.col("created_from_id") == F.col("internal_id"), "left_semi").select(
        F.col("created_from_id").alias("element_id"), F.trunc("p_start", "month").alias("month_start"),
        F.lit(None).cast("double").alias("expected"), F.col("amount_line_level").alias("planned"))
    return expected.unionByName(planned).groupBy("element_id", "month_start").agg(
        F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected_amount"),
        F.coalesce(F.sum("planned"), F.lit(0)).cast("decimal(28,2)").alias("planned_amount"))


def plan_element_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Elements whose Actual plan line amounts do not sum to the converted sales amount."""
    plans, el = load_table(spark, source, "rev_plans"), load_table(spark, source, "rev_elements")
    sched = (plans.where(F.col("revenue_plan_type") == ACTUAL_PLAN)
             .groupBy(F.col("created_from_id").alias("element_id"))
             .agg(F.sum("amount_line_level").alias("scheduled"), F.countDistinct("internal_id").alias("plan_count")))
    conv = el.select(F.col("internal_id").alias("el_id"),
                     (F.col("sales_amount") * F.col("exchange_rate")).alias("converted"))
    joined = sched.join(conv, F.col("element_id") == F.col("el_id"), "inner")
    keep = F.col("converted").isNull() | ~F.col("converted").eqNullSafe(F.col("scheduled"))
    return joined.where(keep).select("element_id", "converted", "scheduled", "plan_count")


def renewal_outcomes_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Contracts per status, those naming an existing renewal order, and those whose order was declined."""
    contracts, gl = load_table(spark, source, "sub_contracts"), load_table(spark, source, "gl_lines")
    orders = (gl.where(F.col("line_id") == 0).groupBy(F.col("internal_id").alias("order_id"))
              .agg(F.max(F.coalesce(F.col("is_declined"), F.lit(False)).cast("int")).alias("declined")))
    joined = contracts.join(orders, F.col("renewal_transaction_id") == F.col("order_id"), "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("order_id").alias("with_renewal_order"),
        F.count(F.when(F.col("declined") == 1, F.lit(1))).alias("declined_renewals"))


# ------------------------------------------------------------- DuckDB SQL
DEFERRED_REVENUE_SCHEDULE_SQL = """
SELECT p.planned_period_id, f.period_end_date AS planned_period_end_date, COUNT(*) AS plan_rows,
       COUNT(DISTINCT p.internal_id) AS plans, CAST(SUM(p.amount_line_level) AS DECIMAL(28,2)) AS amount_total
FROM rev_plans p LEFT JOIN fiscal_periods f ON f.internal_id = p.planned_period_id
WHERE p.revenue_plan_type = 'Actual' AND p.posting_period_id IS NULL
GROUP BY 1, 2
"""

POSTING_TIMELINESS_SUMMARY_SQL = """
SELECT p.posting_period_id, po.period_start_date AS posting_period_start,
       CASE WHEN pl.period_start_date = po.period_start_date THEN 'on_time'
            WHEN po.period_start_date > pl.period_start_date THEN 'late' ELSE 'early' END AS timing,
       COUNT(*) AS plan_rows, CAST(SUM(p.amount_line_level) AS DECIMAL(28,2)) AS amount_total
FROM rev_plans p JOIN fiscal_periods pl ON pl.internal_id = p.planned_period_id
JOIN fiscal_periods po ON po.internal_id = p.posting_period_id
WHERE p.revenue_plan_type = 'Actual' AND p.posting_period_id IS NOT NULL
GROUP BY 1, 2, 3
"""

PLAN_ELEMENT_RECONCILIATION_SQL = """
WITH s AS (SELECT created_from_id, CAST(SUM(amount_line_level) AS DECIMAL(28,2)) AS scheduled,
                  COUNT(DISTINCT internal_id) AS plan_count
           FROM rev_plans WHERE revenue_plan_type = 'Actual' GROUP BY 1)
SELECT e.internal_id AS element_id, CAST(e.sales_amount * e.exchange_rate AS DECIMAL(31,8)) AS converted,
       s.scheduled, s.plan_count
FROM rev_elements e JOIN s ON s.created_from_id = e.internal_id
WHERE e.sales_amount * e.exchange_rate IS NULL OR e.sales_amount * e.exchange_rate IS DISTINCT FROM s.scheduled
"""

RENEWAL_OUTCOMES_BY_STATUS_SQL = """
WITH o AS (SELECT internal_id, MAX(CASE WHEN is_declined THEN 1 ELSE 0 END) AS declined
           FROM gl_lines WHERE line_id = 0 GROUP BY 1)
SELECT c.status, COUNT(*) AS contracts, COUNT(o.internal_id) AS with_renewal_order,
       COUNT(*) FILTER (WHERE o.declined = 1) AS declined_renewals
FROM sub_contracts c LEFT JOIN o ON o.internal_id = c.renewal_transaction_id
GROUP BY 1
"""

RECOGNITION_RECALCULATION_SQL = """
WITH e AS (SELECT internal_id, start_date, end_date, CAST(sales_amount * exchange_rate AS DOUBLE) AS sold,
                  date_diff('day', start_date, end_date) + 1 AS days
           FROM rev_elements WHERE exchange_rate IS NOT NULL AND end_date >= start_date),
d AS (SELECT internal_id, sold, days, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day FROM e),
x AS (SELECT internal_id, CAST(date_trunc('month', day) AS DATE) AS m, MIN(sold) * COUNT(*) / MIN(days) AS a FROM d GROUP BY 1, 2),
p AS (SELECT e.internal_id, CAST(date_trunc('month', f.period_start_date) AS DATE) AS m, SUM(r.amount_line_level) AS a
      FROM rev_plans r JOIN e ON e.internal_id = r.created_from_id JOIN fiscal_periods f ON f.internal_id = r.planned_period_id
      WHERE r.revenue_plan_type = 'Actual' GROUP BY 1, 2)
SELECT coalesce(x.internal_id, p.internal_id) AS element_id, coalesce(x.m, p.m) AS month_start, coalesce(x.a, 0.0) AS expected_amount,
       CAST(coalesce(p.a, 0) AS DECIMAL(28,2)) AS planned_amount
FROM x FULL JOIN p ON x.internal_id = p.internal_id AND x.m = p.m
"""
