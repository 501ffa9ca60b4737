"""Data-quality reports on the accounting export.

They explain what the detail report silently does with dirty input: links
delivered twice, ledger lines missing from (or repeated in) the primary book,
ids naming no row, ledger lines delivered more than once, element terms that
cannot prorate, and reference texts that name no order.

Every report aggregates first (collapsing repeated rows and hot keys with
map-side partial aggregation) and joins only the aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.references import capture_is_integer, order_capture
from recurra.operators.lineage import PRIMARY_BOOK, RECOGNITION_LINK_TYPES
from recurra.sources.tables import load_table

LINK_KEYS = ("applying_id", "applying_line_id", "applied_to_id", "applied_to_line_id")


def duplicate_link_report(spark: SparkSession, source: str) -> DataFrame:
    """Per link type: rows, distinct rows, exact repeats, and link keys seen with several distinct rows."""
    links = load_table(spark, source, "txn_links")
    rows = links.groupBy(*links.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = rows.groupBy("link_type", *LINK_KEYS).agg(F.sum("copies").alias("rows"),
                                                       F.count(F.lit(1)).alias("variants"))
    out = per_key.groupBy("link_type").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("variants").cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("variants") > 1, F.lit(1))).cast("long").alias("keys_with_variants"))
    return out.select("link_type", "total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"), "keys_with_variants")


def book_coverage_check(spark: SparkSession, source: str, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Posting lines held in the primary book on their date other than exactly once."""
    gl, books = load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines")
    lines = gl.where(F.col("is_posting") == F.lit(True)).select("internal_id", "line_id", "trandate").distinct()
    held = (books.groupBy(F.col("internal_id").alias("b_id"), F.col("line_id").alias("b_line"),
                          F.col("trandate").alias("b_date"),
                          (F.col("accounting_book_id") == book_id).alias("b_primary"))
            .agg(F.count(F.lit(1)).alias("b_rows")))
    joined = lines.join(held, (F.col("internal_id") == F.col("b_id")) & (F.col("line_id") == F.col("b_line")),
                        "left")
    same = F.coalesce(F.col("b_primary") & (F.col("b_date") == F.col("trandate")), F.lit(False))
    counted = joined.groupBy("internal_id", "line_id", "trandate").agg(
        F.coalesce(F.sum(F.when(same, F.col("b_rows"))), F.lit(0)).cast("long").alias("book1_rows"),
        F.coalesce(F.sum(F.when(~same, F.col("b_rows"))), F.lit(0)).cast("long").alias("other_book_rows"))
    return counted.where(F.col("book1_rows") != 1)


# (reference name, referring table, referring column, target table, target filter or None)
REFERENCES = (
    ("gl_lines.subsidiary_id", "gl_lines", "subsidiary_id", "subsidiaries", None),
    ("customer_accounts.primary_subsidiary_id", "customer_accounts", "primary_subsidiary_id", "subsidiaries", None),
    ("gl_lines.end_user_id", "gl_lines", "end_user_id", "customer_accounts", None),
    ("rev_arrangements.customer_id", "rev_arrangements", "customer_id", "customer_accounts", None),
    ("deferral_imports.ns_customer_internal_id", "deferral_imports", "ns_customer_internal_id",
     "customer_accounts", None),
    ("gl_lines.contract_2_id", "gl_lines", "contract_2_id", "sub_contracts", None),
    ("sub_contracts.renewal_transaction_id", "sub_contracts", "renewal_transaction_id", "gl_lines", "line_id = 0"),
    ("catalog_items.renew_with_id", "catalog_items", "renew_with_id", "catalog_items", None),
    ("rev_arrangements.item_id", "rev_arrangements", "item_id", "catalog_items", None),
    ("deferral_imports.item_internal_id", "deferral_imports", "item_internal_id", "catalog_items", None),
    ("rev_arrangements.revenue_element_id", "rev_arrangements", "revenue_element_id", "rev_elements", None),
)


def dangling_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Per referring column: non-NULL references, those naming no target row, and their distinct values.

    Each referring table is scanned once (its reference columns unpivoted into
    ``(reference, target, value)`` rows), references are counted per value
    before any join, and all targets are matched in a single join.
    """
    by_table: dict[str, list[tuple[str, str, str]]] = {}
    for name, table, column, target, _ in REFERENCES:
        by_table.setdefault(table, []).append((name, column, target))
    refs = None
    for table, items in by_table.items():
        df = load_table(spark, source, table)
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("reference"), F.lit(t).alias("target"),
                                             F.col(c).cast("long").alias("value")) for n, c, t in items]))
        part = df.select(pairs.alias("r")).select("r.*").where(F.col("value").isNotNull())
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("reference", "target", "value").agg(F.count(F.lit(1)).alias("ref_rows"))

    targets = None
    for target in sorted({t for _, _, _, t, _ in REFERENCES}):
        tgt = load_table(spark, source, target)
        wheres = {w for _, _, _, t, w in REFERENCES if t == target and w}
        for w in wheres:
            tgt = tgt.where(w)
        part = tgt.select(F.lit(target).alias("t_target"), F.col("internal_id").alias("t_id"))
        targets = part if targets is None else targets.unionByName(part)
    targets = targets.distinct()

    flagged = counted.join(targets, (F.col("target") == F.col("t_target")) & (F.col("value") == F.col("t_id")),
                           "left")
    per_ref = flagged.groupBy("reference").agg(
        F.sum("ref_rows").cast("long").alias("non_null_rows"),
        F.sum(F.when(F.col("t_id").isNull(), F.col("ref_rows"))).cast("long").alias("dangling_rows"),
        F.count(F.when(F.col("t_id").isNull(), F.lit(1))).cast("long").alias("dangling_values"))
    names = spark.createDataFrame([(n,) for n, *_ in REFERENCES], "ref_name string")
    out = names.join(per_ref, F.col("ref_name") == F.col("reference"), "left")
    return out.select(F.col("ref_name").alias("reference"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("non_null_rows", "dangling_rows", "dangling_values")])


def ledger_repeat_report(spark: SparkSession, source: str) -> DataFrame:
    """Per document type and month: lines delivered more than once, and the extra rows."""
    gl = load_table(spark, source, "gl_lines")
    per_line = gl.groupBy("internal_id", "line_id", "type", "period_start_date").agg(
        F.count(F.lit(1)).alias("copies"))
    return (per_line.where(F.col("copies") > 1).groupBy("type", "period_start_date")
            .agg(F.count(F.lit(1)).cast("long").alias("repeated_lines"),
                 F.sum(F.col("copies") - 1).cast("long").alias("extra_rows")))


def element_term_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Elements whose term cannot prorate: a missing date, or a term of 0 days or less."""
    el = load_table(spark, source, "rev_elements")
    term = (F.datediff("end_date", "start_date") + 1).cast("long")
    missing = F.col("start_date").isNull() | F.col("end_date").isNull()
    return el.where(missing | (term <= 0)).select(
        F.col("internal_id").alias("element_id"), "start_date", "end_date", term.alias("term_days"),
        F.when(missing, "missing_date").when(term == 0, "zero_term").otherwise("negative_term").alias("problem"))


def source_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Elements whose reference captures a non-integer order id, and whether a ledger line reaches them.

    A reached element with such a reference makes a strict detail run fail.
    """
    el, arr, links, gl = [load_table(spark, source, n) for n in
                          ("rev_elements", "rev_arrangements", "txn_links", "gl_lines")]
    capture = order_capture(F.col("reference_id"))
    bad = (el.select(F.col("internal_id").alias("element_id"), "reference_id", capture.alias("capture"))
           .where(F.col("capture").isNotNull() & ~capture_is_integer(F.col("capture"))))
    bad_arrangements = arr.join(bad.select("element_id"), F.col("revenue_element_id") == F.col("element_id"),
                                "left_semi").select("internal_id", "line_id", "revenue_element_id")
    bad_links = (links.where(F.col("link_type").isin(*RECOGNITION_LINK_TYPES))
                 .join(bad_arrangements, (F.col("applied_to_id") == F.col("internal_id"))
                       & (F.col("applied_to_line_id") == F.col("line_id")), "inner")
                 .select("applying_id", "applying_line_id", "revenue_element_id"))
    reached = (bad_links.join(gl.select(F.col("internal_id").alias("g_id"), F.col("line_id").alias("g_line")),
                              (F.col("applying_id") == F.col("g_id")) & (F.col("applying_line_id") == F.col("g_line")),
                              "left_semi")
               .select(F.col("revenue_element_id").alias("reached_id")).distinct())
    out = bad.join(reached, F.col("element_id") == F.col("reached_id"), "left")
    return out.select("element_id", "reference_id", "capture", F.col("reached_id").isNotNull().alias("is_reached"))


# ------------------------------------------------------------- DuckDB SQL
DUPLICATE_LINK_REPORT_SQL = """
WITH r AS (SELECT applying_id, applying_line_id, applied_to_id, applied_to_line_id, link_type, amount, fxamount,
                  link_date, COUNT(*) AS copies FROM txn_links GROUP BY ALL),
k AS (SELECT link_type, applying_id, applying_line_id, applied_to_id, applied_to_line_id,
             SUM(copies) AS n, COUNT(*) AS variants FROM r GROUP BY ALL)
SELECT link_type, CAST(SUM(n) AS BIGINT) AS total_rows, CAST(SUM(variants) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - SUM(variants) AS BIGINT) AS exact_repeats,
       CAST(COUNT(*) FILTER (WHERE variants > 1) AS BIGINT) AS keys_with_variants
FROM k GROUP BY link_type
"""

BOOK_COVERAGE_CHECK_SQL = """
WITH l AS (SELECT DISTINCT internal_id, line_id, trandate FROM gl_lines WHERE is_posting),
c AS (
  SELECT l.internal_id, l.line_id, l.trandate,
    CAST(COUNT(b.internal_id) FILTER (WHERE b.accounting_book_id = 1 AND b.trandate = l.trandate) AS BIGINT) AS book1_rows,
    CAST(COUNT(b.internal_id) FILTER (WHERE NOT (b.accounting_book_id = 1 AND b.trandate = l.trandate)) AS BIGINT)
      AS other_book_rows
  FROM l LEFT JOIN book_lines b ON b.internal_id = l.internal_id AND b.line_id = l.line_id
  GROUP BY 1, 2, 3)
SELECT * FROM c WHERE book1_rows <> 1
"""


def _dangling_sql() -> str:
    parts = []
    for name, table, column, target, where in REFERENCES:
        cond = f" WHERE {where}" if where else ""
        parts.append(f"""
SELECT '{name}' AS reference, CAST(COUNT(*) AS BIGINT) AS non_null_rows,
  CAST(COUNT(*) FILTER (WHERE t.internal_id IS NULL) AS BIGINT) AS dangling_rows,
  CAST(COUNT(DISTINCT CASE WHEN t.internal_id IS NULL THEN s.{column} END) AS BIGINT) AS dangling_values
FROM {table} s LEFT JOIN (SELECT DISTINCT internal_id FROM {target}{cond}) t ON t.internal_id = s.{column}
WHERE s.{column} IS NOT NULL""")
    return "\nUNION ALL".join(parts)


DANGLING_REFERENCE_REPORT_SQL = _dangling_sql()

LEDGER_REPEAT_REPORT_SQL = """
WITH c AS (SELECT internal_id, line_id, type, period_start_date, COUNT(*) AS copies FROM gl_lines GROUP BY ALL)
SELECT type, period_start_date, CAST(COUNT(*) AS BIGINT) AS repeated_lines, CAST(SUM(copies - 1) AS BIGINT) AS extra_rows
FROM c WHERE copies > 1 GROUP BY 1, 2
"""

ELEMENT_TERM_ANOMALIES_SQL = """
SELECT internal_id AS element_id, start_date, end_date,
       CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS term_days,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
            WHEN date_diff('day', start_date, end_date) + 1 = 0 THEN 'zero_term' ELSE 'negative_term' END AS problem
FROM rev_elements
WHERE start_date IS NULL OR end_date IS NULL OR date_diff('day', start_date, end_date) + 1 <= 0
"""

SOURCE_REFERENCE_AUDIT_SQL = """
WITH b AS (
  SELECT internal_id AS element_id, reference_id, regexp_extract(reference_id, '[^,]*_(.*)', 1) AS capture
  FROM rev_elements WHERE regexp_matches(reference_id, '[^,]*_(.*)')),
bad AS (SELECT * FROM b WHERE NOT (regexp_full_match(capture, '[+-]?[0-9]+') AND TRY_CAST(capture AS BIGINT) IS NOT NULL)),
reached AS (
  SELECT DISTINCT a.revenue_element_id
  FROM txn_links l JOIN rev_arrangements a ON a.internal_id = l.applied_to_id AND a.line_id = l.applied_to_line_id
  WHERE l.link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation')
    AND EXISTS (SELECT 1 FROM gl_lines g WHERE g.internal_id = l.applying_id AND g.line_id = l.applying_line_id))
SELECT bad.element_id, bad.reference_id, bad.capture, r.revenue_element_id IS NOT NULL AS is_reached
FROM bad LEFT JOIN reached r ON r.revenue_element_id = bad.element_id
"""
