"""Why the recurring-revenue report's totals differ from the ledger.

The report holds a ledger line once for every copy of it, every matching
primary-book row and every combination of links, plans, overrides, successors
and headers.  Counting each of these per line gives every difference a cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, collapse_copies, row_count
from recurra.operators.filters import filter_posted_income, filter_recurring_accounts
from recurra.operators.joins import left_lookup
from recurra.operators.lineage import PRIMARY_BOOK, book_frame
from recurra.plans.detail import DETAIL_ROWS_CTE, trace_detail
from recurra.plans.ledger import LINE_KEY
from recurra.sources.tables import AccountingTables


def line_repeats(tables: AccountingTables, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Each candidate line once: its copies, matching book rows (``book_rows``) and rows in the report (``report_rows``).

    Candidates pass the report's tests on posting, account type and account,
    whether a book holds them or not.
    """
    lines = collapse_copies(filter_recurring_accounts(filter_posted_income(tables.gl_lines)), LINE_KEY,
                            ("trandate", "period_start_date", "account_num", "amount"))
    books = book_frame(tables.book_lines, book_id).groupBy("book_internal_id", "book_line_id", "book_trandate").agg(
        F.count(F.lit(1)).alias("book_rows"))
    rows = trace_detail(tables, book_id, resolve_dimensions=False).groupBy(
        F.col("internal_id").alias("report_id"), F.col("line_id").alias("report_line_id")).agg(row_count().alias("report_rows"))
    lines = left_lookup(lines, books, [("internal_id", "book_internal_id"), ("line_id", "book_line_id"), ("trandate", "book_trandate")])
    lines = left_lookup(lines, rows, [("internal_id", "report_id"), ("line_id", "report_line_id")], spread_buckets=0)
    return lines.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("book_rows", "report_rows")}).select(
        *LINE_KEY, "period_start_date", "account_num", "amount", COPIES, "book_rows", "report_rows")


def reconcile_report(tables: AccountingTables, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Per period and account: the ledger amount, what each cause adds or takes away, and the report's amount.

    ``line_amount + copy_amount + missing_book_amount + book_repeat_amount + trace_repeat_amount = report_amount``.
    """
    copies, books, rows = F.col(COPIES), F.col("book_rows"), F.col("report_rows")

    def total(times: Column, name: str) -> Column:
        return F.sum(F.col("amount") * times).cast("decimal(28,2)").alias(name)

    return line_repeats(tables, book_id).groupBy("period_start_date", "account_num").agg(
        total(F.lit(1), "line_amount"), total(copies - 1, "copy_amount"),
        total(F.when(books == 0, -copies).otherwise(0), "missing_book_amount"),
        total(F.when(books > 1, copies * (books - 1)).otherwise(0), "book_repeat_amount"),
        total(rows - copies * books, "trace_repeat_amount"), total(rows, "report_amount"))


def ledger_report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per period and account, why the recurring-revenue report's total differs from the ledger."""
    return reconcile_report(AccountingTables.load(spark, source))


# ------------------------------------------------------------- DuckDB SQL
LEDGER_REPORT_RECONCILIATION_SQL = DETAIL_ROWS_CTE + """
, candidates AS (
  SELECT g.*, (SELECT COUNT(*) FROM book_lines b WHERE b.internal_id = g.internal_id AND b.line_id = g.line_id
               AND b.trandate = g.trandate AND b.accounting_book_id = 1) AS matches
  FROM gl_lines g
  WHERE g.is_posting AND g.account_type = 'Income'
    AND (lower(g.account) LIKE '%subscription%' OR lower(g.account) LIKE '%maintenance%')
    AND lower(g.account) NOT LIKE '%intergroup%'),
once AS (SELECT period_start_date, account_num, SUM(amount) AS a
         FROM (SELECT DISTINCT internal_id, line_id, period_start_date, account_num, amount FROM candidates) GROUP BY 1, 2),
every AS (SELECT period_start_date, account_num, SUM(amount) AS a,
                 SUM(CASE WHEN matches = 0 THEN -amount ELSE 0 END) AS missing,
                 SUM(CASE WHEN matches > 1 THEN amount * (matches - 1) ELSE 0 END) AS books FROM candidates GROUP BY 1, 2),
held AS (SELECT period_start_date, account_num, SUM(amount) AS a FROM kept GROUP BY 1, 2),
report AS (SELECT period_start_date, account_num, SUM(amount) AS a FROM t GROUP BY 1, 2)
SELECT e.period_start_date, e.account_num, CAST(o.a AS DECIMAL(28,2)) AS line_amount, CAST(e.a - o.a AS DECIMAL(28,2)) AS copy_amount,
       CAST(e.missing AS DECIMAL(28,2)) AS missing_book_amount, CAST(e.books AS DECIMAL(28,2)) AS book_repeat_amount,
       CAST(coalesce(r.a, 0) - coalesce(h.a, 0) AS DECIMAL(28,2)) AS trace_repeat_amount,
       CAST(coalesce(r.a, 0) AS DECIMAL(28,2)) AS report_amount
FROM every e JOIN once o ON o.period_start_date = e.period_start_date AND o.account_num IS NOT DISTINCT FROM e.account_num
LEFT JOIN held h ON h.period_start_date = e.period_start_date AND h.account_num IS NOT DISTINCT FROM e.account_num
LEFT JOIN report r ON r.period_start_date = e.period_start_date AND r.account_num IS NOT DISTINCT FROM e.account_num
"""
