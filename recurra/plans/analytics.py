"""Approximate statistics, audit sampling and chain resolution over the ledger.

Approximate aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial sketches across tasks, so a hot month or account
costs no more than any other.  The audit sample is exact per stratum
(:mod:`recurra.operators.sampling`).  Chain walks follow successor and renewal
pointers to their ends (:mod:`recurra.operators.graph`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.graph import walk_pointers, walk_successors
from recurra.operators.sampling import stratified_sample
from recurra.plans.ledger import reportable_lines, weighted_lines
from recurra.sources.tables import load_table

# Relative standard deviation of the distinct-customer sketch; estimates stay well within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
AUDIT_FRACTION = 0.01
AUDIT_SEED = 20240101


def _weighted(spark: SparkSession, source: str) -> DataFrame:
    return weighted_lines(load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines"))


def approx_distinct_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct customers with recognized recurring revenue per ledger month."""
    return _weighted(spark, source).groupBy("period_start_date").agg(
        F.approx_count_distinct("entity_id", DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_amount_quantiles_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per account, with exact line counts."""
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9], QUANTILE_ACCURACY)
    rows = reportable_lines(load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines"))
    agg = rows.groupBy("account_num").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return agg.select("account_num", "line_count", F.col("_q")[0].cast("double").alias("median_amount"),
                      F.col("_q")[1].cast("double").alias("p90_amount"))


def ledger_audit_sample(spark: SparkSession, source: str, seed: int = AUDIT_SEED,
                        fraction: float = AUDIT_FRACTION) -> DataFrame:
    """A reproducible random sample of ``ceil(fraction * n)`` reportable lines per account."""
    return stratified_sample(_weighted(spark, source), "account_num",
                             ["internal_id", "line_id", "period_start_date", "amount"], fraction, seed)


def successor_chain_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Each customer record with every final successor record its chain reaches, and the hops."""
    customers = load_table(spark, source, "customer_accounts")
    nodes = customers.select(F.col("internal_id").alias("node")).distinct()
    edges = customers.where(F.col("old_subsidiary_customer_id").isNotNull()).select(
        F.col("old_subsidiary_customer_id").alias("src"), F.col("internal_id").alias("dst"))
    walked = walk_successors(nodes, edges)
    return walked.select(F.col("start").alias("customer_id"), F.col("final").alias("final_customer_id"),
                         F.col("hops").cast("int").alias("hops"))


def renewal_item_chain(spark: SparkSession, source: str) -> DataFrame:
    """Each catalog item's renewal chain followed to its last item, with how the walk ended."""
    items = load_table(spark, source, "catalog_items").select(
        F.col("internal_id").alias("id"), F.col("renew_with_id").alias("next"))
    walked = walk_pointers(items)
    return walked.select(F.col("start").alias("item_id"), F.col("terminal").alias("terminal_item_id"),
                         F.col("hops").cast("int").alias("hops"), "status")


# ------------------------------------------------------------- DuckDB SQL
SUCCESSOR_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT internal_id AS node FROM customer_accounts),
edges AS (SELECT DISTINCT old_subsidiary_customer_id AS src, internal_id AS dst FROM customer_accounts
          WHERE old_subsidiary_customer_id IS NOT NULL),
walk(start, cur, hops, path) AS (
  SELECT node, node, 0, [node] FROM nodes
  UNION ALL
  SELECT w.start, e.dst, w.hops + 1, list_append(w.path, e.dst)
  FROM walk w JOIN edges e ON e.src = w.cur WHERE NOT list_contains(w.path, e.dst))
SELECT w.start AS customer_id, w.cur AS final_customer_id, CAST(MIN(w.hops) AS INTEGER) AS hops
FROM walk w
WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = w.cur AND NOT list_contains(w.path, e.dst))
GROUP BY 1, 2
"""

RENEWAL_ITEM_CHAIN_SQL = """
WITH RECURSIVE walk(start, cur, hops, path, status) AS (
  SELECT internal_id, internal_id, 0, [internal_id], CAST(NULL AS VARCHAR) FROM catalog_items
  UNION ALL
  SELECT w.start,
         CASE WHEN c.renew_with_id IS NULL OR n.internal_id IS NULL OR list_contains(w.path, c.renew_with_id)
              THEN w.cur ELSE c.renew_with_id END,
         CASE WHEN c.renew_with_id IS NULL OR n.internal_id IS NULL OR list_contains(w.path, c.renew_with_id)
              THEN w.hops ELSE w.hops + 1 END,
         list_append(w.path, c.renew_with_id),
         CASE WHEN c.renew_with_id IS NULL THEN 'end' WHEN n.internal_id IS NULL THEN 'missing'
              WHEN list_contains(w.path, c.renew_with_id) THEN 'cycle' END
  FROM walk w JOIN catalog_items c ON c.internal_id = w.cur
  LEFT JOIN catalog_items n ON n.internal_id = c.renew_with_id
  WHERE w.status IS NULL)
SELECT start AS item_id, cur AS terminal_item_id, CAST(hops AS INTEGER) AS hops, status FROM walk
WHERE status IS NOT NULL
"""

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
WITH r AS (
  SELECT g.period_start_date, g.entity_id
  FROM gl_lines g JOIN book_lines b ON g.internal_id = b.internal_id AND g.line_id = b.line_id
   AND g.trandate = b.trandate AND b.accounting_book_id = 1
  WHERE g.is_posting AND g.account_type = 'Income'
    AND (lower(g.account) LIKE '%subscription%' OR lower(g.account) LIKE '%maintenance%')
    AND lower(g.account) NOT LIKE '%intergroup%')
SELECT period_start_date, CAST(COUNT(DISTINCT entity_id) AS DOUBLE) AS distinct_customers FROM r GROUP BY 1
"""
