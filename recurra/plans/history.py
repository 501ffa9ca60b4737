"""How reported revenue changed after the fact, and what became of contracts that ran out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, row_count, weighted_sum
from recurra.operators.graph import cut_lineage
from recurra.operators.joins import left_lookup
from recurra.operators.lineage import header_lookup
from recurra.plans.detail import RECURRING_REVENUE_DETAIL_SQL, detail_rows, trace_detail
from recurra.plans.ledger import REPORTABLE_LINES_CTE, collapsed_reportable_lines
from recurra.sources.tables import AccountingTables, load_table

MONEY_SUM = "decimal(28,2)"
LOST, RENEWED = ("Renewal Rejected", "Canceled"), "Renewed"


def reported_revenue_history(spark: SparkSession, source: str) -> DataFrame:
    """Per ledger month and month of entry: what was entered, what a report then showed, and what it still missed.

    Lines are summed before the running total, so a month costs one row for
    each month in which something was entered for it.
    """
    lines = collapsed_reportable_lines(load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines"),
                                       columns=("internal_id", "line_id", "trandate", "period_start_date", "amount", "last_modified"))
    entered = lines.groupBy(F.trunc("period_start_date", "month").alias("ledger_month"),
                            F.trunc(F.to_date("last_modified"), "month").alias("entry_month")).agg(
        row_count().alias("entered_lines"), weighted_sum("amount").alias("entered_amount"))
    month = Window.partitionBy("ledger_month")
    reported = F.sum("entered_amount").over(month.orderBy("entry_month"))
    return entered.select("*", reported.cast(MONEY_SUM).alias("reported_amount"),
                          (F.sum("entered_amount").over(month) - reported).cast(MONEY_SUM).alias("still_missing"))


def renewal_revenue_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Per month in which contracts run out: the revenue of their last twelve months, and how much was renewed, lost or is open."""
    tables = AccountingTables.load(spark, source)
    rows = detail_rows(trace_detail(tables), True, COPIES)
    monthly = cut_lineage(rows.groupBy(F.col("contract_id").alias("revenue_of"), F.trunc("period_start_date", "month").alias("month")).agg(
        weighted_sum("full_recognized_amount").alias("revenue")))
    last = monthly.agg(F.max("month")).first()[0]
    contracts = tables.sub_contracts.where(F.col("end_date").isNotNull()).select(
        F.col("internal_id").alias("contract"), "status", "renewal_transaction_id", F.trunc("end_date", "month").alias("expiry_month"))
    orders = header_lookup(tables.gl_lines, "renewing_", ("internal_id", "is_declined"))
    contracts = left_lookup(contracts, orders, [("renewal_transaction_id", "renewing_internal_id")], row_hash=("contract",))
    lost = F.coalesce(F.col("status").isin(*LOST), F.lit(False)) | F.coalesce("renewing_is_declined", F.lit(False))
    renewed = F.coalesce(F.col("status") == RENEWED, F.lit(False)) | F.col("renewing_internal_id").isNotNull()
    contracts = contracts.select("contract", "expiry_month", F.when(lost, "lost").when(renewed, "renewed").otherwise("open").alias("outcome"))
    until = F.least("expiry_month", F.lit(last).cast("date"))
    due = (contracts.join(monthly, (F.col("contract") == F.col("revenue_of")) & F.col("month").between(F.add_months(until, -11), until), "left")
           .groupBy("contract", "expiry_month", "outcome").agg(F.sum("revenue").alias("revenue")))
    total = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM)
    out = due.groupBy("expiry_month").agg(
        F.count(F.lit(1)).alias("contracts"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("due_revenue"),
        *[total(outcome).alias(f"{outcome}_revenue") for outcome in ("renewed", "lost", "open")])
    settled = (F.col("renewed_revenue") + F.col("lost_revenue")).cast("double")
    return out.withColumn("renewal_rate", F.col("renewed_revenue").cast("double") / F.nullif(settled, F.lit(0.0)))


# ------------------------------------------------------------- DuckDB SQL
REPORTED_REVENUE_HISTORY_SQL = REPORTABLE_LINES_CTE + """
, e AS (SELECT CAST(date_trunc('month', period_start_date) AS DATE) AS ledger_month,
               CAST(date_trunc('month', last_modified) AS DATE) AS entry_month, COUNT(*) AS entered_lines, SUM(amount) AS a
        FROM r GROUP BY 1, 2)
SELECT ledger_month, entry_month, entered_lines, CAST(a AS DECIMAL(28,2)) AS entered_amount,
       CAST((SELECT SUM(x.a) FROM e x WHERE x.ledger_month = e.ledger_month AND x.entry_month <= e.entry_month) AS DECIMAL(28,2)) AS reported_amount,
       CAST(coalesce((SELECT SUM(x.a) FROM e x WHERE x.ledger_month = e.ledger_month AND x.entry_month > e.entry_month), 0) AS DECIMAL(28,2)) AS still_missing
FROM e
"""

RENEWAL_REVENUE_OUTCOMES_SQL = f"""
WITH d AS (SELECT contract_id, CAST(date_trunc('month', period_start_date) AS DATE) AS m, full_recognized_amount AS a
           FROM ({RECURRING_REVENUE_DETAIL_SQL}) x),
last AS (SELECT MAX(m) AS m FROM d),
c AS (
  SELECT s.internal_id, CAST(date_trunc('month', s.end_date) AS DATE) AS expiry_month,
    CASE WHEN s.status IN ('Renewal Rejected', 'Canceled')
           OR EXISTS (SELECT 1 FROM gl_lines g WHERE g.internal_id = s.renewal_transaction_id AND g.line_id = 0 AND g.is_declined) THEN 'lost'
         WHEN s.status = 'Renewed'
           OR EXISTS (SELECT 1 FROM gl_lines g WHERE g.internal_id = s.renewal_transaction_id AND g.line_id = 0) THEN 'renewed'
         ELSE 'open' END AS outcome
  FROM sub_contracts s WHERE s.end_date IS NOT NULL),
r AS (
  SELECT c.internal_id, c.expiry_month, c.outcome, coalesce(SUM(d.a), 0) AS a
  FROM c CROSS JOIN last LEFT JOIN d ON d.contract_id = c.internal_id AND d.m <= least(c.expiry_month, last.m)
   AND d.m > least(c.expiry_month, last.m) - INTERVAL 12 MONTH
  GROUP BY 1, 2, 3),
t AS (SELECT expiry_month, COUNT(*) AS contracts, SUM(a) AS due, coalesce(SUM(a) FILTER (outcome = 'renewed'), 0) AS renewed,
             coalesce(SUM(a) FILTER (outcome = 'lost'), 0) AS lost, coalesce(SUM(a) FILTER (outcome = 'open'), 0) AS open FROM r GROUP BY 1)
SELECT expiry_month, contracts, CAST(due AS DECIMAL(28,2)) AS due_revenue, CAST(renewed AS DECIMAL(28,2)) AS renewed_revenue,
       CAST(lost AS DECIMAL(28,2)) AS lost_revenue, CAST(open AS DECIMAL(28,2)) AS open_revenue,
       CAST(renewed AS DOUBLE) / nullif(CAST(renewed + lost AS DOUBLE), 0) AS renewal_rate
FROM t
"""
