"""Ledger-level queries: the lines the recurring-revenue report keeps, and roll-ups of them.

Every job takes ``(spark, source)``, where ``source`` is a folder or catalog
namespace holding the accounting tables (:mod:`recurra.sources.tables`).
Roll-ups group with map-side partial aggregation, so a customer or account
owning a large share of the lines still shuffles one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators.copies import collapse_copies, expand_copies, has_hot_copies, row_count, weighted_sum
from recurra.operators.filters import (filter_posted_income, filter_recurring_accounts,
                                       filter_trailing_months, transaction_headers)
from recurra.operators.joins import BROADCAST_ROW_LIMIT, left_lookup
from recurra.operators.lineage import (PRIMARY_BOOK, arrangement_frame, attach_recognition_links,
                                       item_frame, restrict_to_book)
from recurra.sources.tables import load_table

REPORTABLE_COLUMNS = ("internal_id", "line_id", "period_start_date", "subsidiary_id", "entity_id",
                      "account_num", "amount", "fxsubamount")


LINE_KEY = ("internal_id", "line_id")

# Ledger columns the reports read; the ledger's rows sharing (internal_id, line_id) are copies.
LEDGER_COLUMNS = ("internal_id", "line_id", "type", "document_number", "trandate", "period_id",
                  "period_start_date", "period_end_date", "subsidiary_id", "entity_id", "customer_name",
                  "account", "account_num", "account_type", "class", "department", "status", "currency",
                  "amount", "fxsubamount", "is_posting")


# Ledger columns the roll-ups, samples and models read from the reportable lines.
ROLLUP_COLUMNS = ("internal_id", "line_id", "trandate", "period_id", "period_start_date", "subsidiary_id",
                  "entity_id", "account_num", "amount", "fxsubamount")


def collapsed_reportable_lines(ledger: DataFrame, books: DataFrame, book_id: int = PRIMARY_BOOK,
                               columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """Reportable lines with exact ledger copies collapsed into a ``_copies`` count.

    Copies of a ledger line are collapsed on the line key, combining
    map-side, and that aggregation is the one shuffle of the ledger: the book
    join (and the link join after it) reuse its partitioning.  Repeated book
    rows still give repeated rows.  The book join is an inner join, so a book
    key repeated a great many times is split by adaptive execution's skew
    join on either side.
    """
    kept = collapse_copies(filter_recurring_accounts(filter_posted_income(ledger)), ("internal_id", "line_id"),
                           columns)
    return restrict_to_book(kept, books, book_id)


def weighted_lines(ledger: DataFrame, books: DataFrame, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Reportable lines for roll-ups: :data:`ROLLUP_COLUMNS` and a weight, never expanded."""
    return collapsed_reportable_lines(ledger, books, book_id, ROLLUP_COLUMNS)


def reportable_lines(ledger: DataFrame, books: DataFrame, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Posted income lines on recurring accounts, held in the primary book on the same date.

    One row per ledger row and matching book row (repeated book rows repeat
    the line), with the columns of :data:`ROLLUP_COLUMNS` and the book's id and name.
    """
    return expand_copies(weighted_lines(ledger, books, book_id), LINE_KEY, has_hot_copies(ledger, LINE_KEY))


def _tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, source, n) for n in names]


# ------------------------------------------------------------- row queries
def posted_income_lines(spark: SparkSession, source: str) -> DataFrame:
    """Ledger lines that post on an account of type exactly ``Income``."""
    (gl,) = _tables(spark, source, "gl_lines")
    return filter_posted_income(gl).select("internal_id", "line_id", "period_start_date", "account",
                                           "amount", "fxsubamount")


def recurring_account_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines on subscription or maintenance accounts, intergroup accounts left out."""
    (gl,) = _tables(spark, source, "gl_lines")
    return filter_recurring_accounts(gl).select("internal_id", "line_id", "account", "account_type",
                                                "is_posting", "amount")


def reportable_recurring_lines(spark: SparkSession, source: str) -> DataFrame:
    """The ledger lines the recurring-revenue report keeps."""
    gl, books = _tables(spark, source, "gl_lines", "book_lines")
    return reportable_lines(gl, books).select(*REPORTABLE_COLUMNS)


def book_restriction(spark: SparkSession, source: str) -> DataFrame:
    """Ledger lines joined to their primary-book rows of the same date."""
    gl, books = _tables(spark, source, "gl_lines", "book_lines")
    return restrict_to_book(gl, books).select("internal_id", "line_id", "trandate", "accounting_book_id",
                                              "accounting_book_name")


def ledger_headers(spark: SparkSession, source: str) -> DataFrame:
    """Document headers (line 0): the ledger read as sales and renewal orders."""
    (gl,) = _tables(spark, source, "gl_lines")
    return transaction_headers(gl).select("internal_id", "type", "document_number", "trandate", "status", "end_user_id",
                                  "contract_2_id", "from_contract_id", "contract_start_date",
                                  "contract_end_date", "is_declined")


TRAILING_END = dt.date(2025, 6, 30)


def ledger_trailing_months(spark: SparkSession, source: str, end: str | dt.date = TRAILING_END,
                           months: int = 25) -> DataFrame:
    """Ledger lines whose period starts in the trailing ``months`` up to ``end``."""
    (gl,) = _tables(spark, source, "gl_lines")
    return filter_trailing_months(gl, "period_start_date", end, months).select(
        "internal_id", "line_id", "period_start_date", "amount")


# ----------------------------------------------------------------- roll-ups
def _rollup(df: DataFrame, keys: list[str], with_amount: bool = True, with_fx: bool = True) -> DataFrame:
    aggs = [row_count().alias("line_count")]
    if with_amount:
        aggs.append(weighted_sum("amount").alias("amount_total"))
    if with_fx:
        aggs.append(weighted_sum("fxsubamount").alias("fxsubamount_total"))
    return df.groupBy(*keys).agg(*aggs)


def revenue_totals(lines: DataFrame) -> DataFrame:
    """Line count and exact amount sums of weighted lines per ledger period and account number."""
    return _rollup(lines, ["period_start_date", "account_num"])


def revenue_by_period_account(spark: SparkSession, source: str) -> DataFrame:
    """Line count and exact amount sums per ledger period and account number."""
    gl, books = _tables(spark, source, "gl_lines", "book_lines")
    return revenue_totals(weighted_lines(gl, books))


def revenue_by_customer_month(spark: SparkSession, source: str) -> DataFrame:
    """Line count and exact amount sums per customer (the line's own entity) and month."""
    gl, books = _tables(spark, source, "gl_lines", "book_lines")
    return _rollup(weighted_lines(gl, books), ["entity_id", "period_start_date"])


def revenue_by_subsidiary_currency(spark: SparkSession, source: str) -> DataFrame:
    """Subsidiary-currency revenue per subsidiary base currency and month."""
    gl, books, subs = _tables(spark, source, "gl_lines", "book_lines", "subsidiaries")
    cur = subs.select(F.col("internal_id").alias("sub_key"), F.col("base_currency"))
    lines = left_lookup(weighted_lines(gl, books), cur, [("subsidiary_id", "sub_key")],
                        broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=("internal_id", "line_id"))
    return _rollup(lines, ["base_currency", "period_start_date"], with_amount=False)


TOP_CUSTOMER_YEAR = 2024


def top_customers_by_revenue(spark: SparkSession, source: str, year: int = TOP_CUSTOMER_YEAR,
                             top: int = 20) -> DataFrame:
    """The ``top`` customers by exact revenue over the year's periods, ranked 1..top.

    Ties are broken by the smaller entity id.  The ranking keeps only ``top``
    rows per task before a single small merge.
    """
    gl, books = _tables(spark, source, "gl_lines", "book_lines")
    lines = weighted_lines(gl, books).where(
        F.col("period_start_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    totals = lines.groupBy("entity_id").agg(weighted_sum("amount").alias("total"), row_count().alias("line_count"))
    best = totals.orderBy(F.col("total").desc(), F.col("entity_id").asc()).limit(top)
    order = Window.orderBy(F.col("total").desc(), F.col("entity_id").asc())
    return best.select(F.row_number().over(order).alias("rank"), "entity_id", "total", "line_count")


def revenue_by_product_line_month(spark: SparkSession, source: str) -> DataFrame:
    """Revenue per product line of the arrangement's own item and ledger month."""
    gl, books, links, arr, items = _tables(spark, source, "gl_lines", "book_lines", "txn_links",
                                           "rev_arrangements", "catalog_items")
    traced = attach_recognition_links(weighted_lines(gl, books), links)
    arrangement = arrangement_frame(arr).select("arrangement_id", "arrangement_line_id", "arrangement_item_id")
    traced = left_lookup(traced, arrangement, [("link_applied_to_id", "arrangement_id"),
                                               ("link_applied_to_line_id", "arrangement_line_id")],
                         row_hash=("internal_id", "line_id"))
    catalog = item_frame(items, "cat_").select("cat_id", "cat_product_line_id")
    traced = left_lookup(traced, catalog, [("arrangement_item_id", "cat_id")],
                         broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=("internal_id", "line_id"))
    return (traced.groupBy(F.col("cat_product_line_id").alias("product_line_id"), "period_start_date")
            .agg(row_count().alias("line_count"), weighted_sum("amount").alias("amount_total")))


# ------------------------------------------------------------- DuckDB SQL
REPORTABLE_LINES_CTE = """
WITH r AS (
  SELECT g.*, b.accounting_book_id, b.accounting_book_name
  FROM gl_lines g JOIN book_lines b
    ON g.internal_id = b.internal_id AND g.line_id = b.line_id AND g.trandate = b.trandate
   AND b.accounting_book_id = 1
  WHERE g.is_posting AND g.account_type = 'Income'
    AND (lower(g.account) LIKE '%subscription%' OR lower(g.account) LIKE '%maintenance%')
    AND lower(g.account) NOT LIKE '%intergroup%')
"""

POSTED_INCOME_LINES_SQL = """
SELECT internal_id, line_id, period_start_date, account, amount, fxsubamount
FROM gl_lines WHERE is_posting AND account_type = 'Income'
"""

RECURRING_ACCOUNT_LINES_SQL = """
SELECT internal_id, line_id, account, account_type, is_posting, amount FROM gl_lines
WHERE (lower(account) LIKE '%subscription%' OR lower(account) LIKE '%maintenance%')
  AND lower(account) NOT LIKE '%intergroup%'
"""

REPORTABLE_RECURRING_LINES_SQL = REPORTABLE_LINES_CTE + """
SELECT internal_id, line_id, period_start_date, subsidiary_id, entity_id, account_num, amount, fxsubamount FROM r
"""

BOOK_RESTRICTION_SQL = """
SELECT g.internal_id, g.line_id, g.trandate, b.accounting_book_id, b.accounting_book_name
FROM gl_lines g JOIN book_lines b ON g.internal_id = b.internal_id AND g.line_id = b.line_id
 AND g.trandate = b.trandate AND b.accounting_book_id = 1
"""

LEDGER_HEADERS_SQL = """
SELECT internal_id, type, document_number, trandate, status, end_user_id, contract_2_id, from_contract_id,
       contract_start_date, contract_end_date, is_declined
FROM gl_lines WHERE line_id = 0
"""

LEDGER_TRAILING_MONTHS_SQL = """
SELECT internal_id, line_id, period_start_date, amount FROM gl_lines
WHERE period_start_date BETWEEN DATE '2023-05-30' AND DATE '2025-06-30'
"""

REVENUE_BY_PERIOD_ACCOUNT_SQL = REPORTABLE_LINES_CTE + """
SELECT period_start_date, account_num, COUNT(*) AS line_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_total, CAST(SUM(fxsubamount) AS DECIMAL(28,2)) AS fxsubamount_total
FROM r GROUP BY 1, 2
"""

REVENUE_BY_CUSTOMER_MONTH_SQL = REPORTABLE_LINES_CTE + """
SELECT entity_id, period_start_date, COUNT(*) AS line_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_total, CAST(SUM(fxsubamount) AS DECIMAL(28,2)) AS fxsubamount_total
FROM r GROUP BY 1, 2
"""

REVENUE_BY_SUBSIDIARY_CURRENCY_SQL = REPORTABLE_LINES_CTE + """
SELECT s.base_currency, r.period_start_date, COUNT(*) AS line_count,
       CAST(SUM(r.fxsubamount) AS DECIMAL(28,2)) AS fxsubamount_total
FROM r LEFT JOIN subsidiaries s ON s.internal_id = r.subsidiary_id GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = REPORTABLE_LINES_CTE + """
, t AS (SELECT entity_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS total, COUNT(*) AS line_count FROM r
        WHERE period_start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, entity_id) AS INTEGER) AS rank, entity_id, total, line_count
FROM t ORDER BY total DESC, entity_id LIMIT 20
"""

REVENUE_BY_PRODUCT_LINE_MONTH_SQL = REPORTABLE_LINES_CTE + """
, l AS (SELECT DISTINCT * FROM txn_links),
t AS (
  SELECT r.period_start_date, r.amount, c.product_line_id
  FROM r
  LEFT JOIN l ON r.internal_id = l.applying_id AND r.line_id = l.applying_line_id
   AND l.link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation')
  LEFT JOIN rev_arrangements a ON a.internal_id = l.applied_to_id AND a.line_id = l.applied_to_line_id
  LEFT JOIN catalog_items c ON c.internal_id = a.item_id)
SELECT product_line_id, period_start_date, COUNT(*) AS line_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_total
FROM t GROUP BY 1, 2
"""
