"""Structured Streaming jobs over arriving ledger lines.

The ledger is read as a stream of files, which arrive in any order in a folder
or a catalog table; the other accounting tables are static lookups.  Every job keeps
its progress in a checkpoint folder, so a restart after a stop neither loses
nor repeats input, and writes its result to a table folder:

* reports run as a query of their own on every micro-batch and write to a
  folder named by its number, which a replayed batch overwrites;
* the late-entry monitor runs in complete mode and overwrites its table;
* deduplicated lines append through the file sink, whose commit log makes
  each row appear once even when a batch is replayed.

No watermark drops rows: a line entered a year after its period still
updates that period, and a copy arriving a year later is still recognized as
a copy.  The state this needs is bounded by periods x accounts for the
aggregates and by distinct ledger lines for the deduplication; on a cluster,
a RocksDB state store keeps the latter on disk.

State and tables live in the job's folder (:mod:`recurra.sources.state`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.filters import filter_posted_income, filter_recurring_accounts
from recurra.operators.joins import fits_broadcast
from recurra.plans.detail import detail_columns, recurring_revenue_detail_frame
from recurra.plans.ledger import LEDGER_COLUMNS, revenue_totals, weighted_lines
from recurra.sources.state import job_folder
from recurra.sources.tables import AccountingTables, load_table
from recurra.streaming.table_streams import finish, stream_table

LATE_AFTER_DAYS = 30


def read_ledger_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger table of ``source`` (a folder or a catalog namespace) as a stream of arriving files."""
    return stream_table(spark, source, "gl_lines", max_files_per_trigger)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def matching_batch(batch: DataFrame) -> Callable[..., DataFrame]:
    """A filter ``(table, document column, line column)`` that keeps the rows of the batch's documents or lines.

    The batch's keys are broadcast while it has few rows, so a large table is
    filtered where it is read and only the rows that match are shuffled.
    """
    lines = batch.select(F.col("internal_id").alias("_document"), F.col("line_id").alias("_line")).distinct()
    few = fits_broadcast(batch)

    def of_batch(table: DataFrame, document: str, line: str | None = None) -> DataFrame:
        same = F.col(document) == F.col("_document")
        same = same if line is None else same & (F.col(line) == F.col("_line"))
        return table.join(F.broadcast(lines), same, "left_semi") if few else table

    return of_batch


def run_by_batch(spark: SparkSession, source: str, folder: str, rows_of: Callable[[DataFrame, Callable[..., DataFrame]], DataFrame]) -> DataFrame:
    """Apply ``rows_of`` to every micro-batch of reportable lines and its :func:`matching_batch`; returns the rows of all batches so far.

    A batch is an ordinary query, with adaptive execution and copies as weights,
    and has a folder of its own: one replayed after a stop replaces its rows.
    The stream is cut down to the lines and columns that reports read before it
    is split into batches, for a batch always reads all that its stream holds.
    """
    table = f"{folder}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows_of(batch, matching_batch(batch)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    lines = filter_recurring_accounts(filter_posted_income(read_ledger_stream(spark, source))).select(*LEDGER_COLUMNS)
    finish([lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()])
    return spark.read.parquet(table).drop("batch_id")


def revenue_stream_by_period(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Running revenue per period and account over every arrived ledger file, from the sums that each batch added."""
    folder, books = job_folder(spark, "revenue_stream_by_period", source, state_dir), load_table(spark, source, "book_lines")
    sums = run_by_batch(spark, source, folder, lambda batch, of_batch: revenue_totals(
        weighted_lines(batch, of_batch(books, "internal_id", "line_id"))))
    return sums.groupBy("period_start_date", "account_num").agg(
        F.sum("line_count").alias("line_count"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("amount_total", "fxsubamount_total")])


def distinct_ledger_lines(ledger_stream: DataFrame) -> DataFrame:
    """Each (internal_id, line_id) once; later copies are dropped however late they arrive.

    ``last_modified`` is delivered as a session-time-zone timestamp.
    """
    return ledger_stream.dropDuplicates(["internal_id", "line_id"]).select(
        "internal_id", "line_id", "type", "trandate", "period_id", "amount",
        F.col("last_modified").cast("timestamp").alias("last_modified"))


def ledger_stream_dedup(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Deliver each ledger line once to a table; return the table."""
    folder = job_folder(spark, "ledger_stream_dedup", source, state_dir)
    query = (distinct_ledger_lines(read_ledger_stream(spark, source)).writeStream.format("parquet")
             .outputMode("append").option("path", f"{folder}/table")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    finish([query])
    return spark.read.parquet(f"{folder}/table")


def late_entries(ledger_stream: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Streaming count and amount of lines entered more than ``days`` after their period ended."""
    late = F.datediff(F.to_date("last_modified"), F.col("period_end_date")) > days
    return ledger_stream.where(late).groupBy("period_id").agg(
        F.max("period_end_date").alias("period_end_date"), F.count(F.lit(1)).alias("late_rows"),
        F.sum("amount").alias("late_amount"))


def late_entry_monitor(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Run the late-entry monitor over every arrived ledger file; return its table."""
    folder = job_folder(spark, "late_entry_monitor", source, state_dir)
    query = (late_entries(read_ledger_stream(spark, source)).writeStream.outputMode("complete")
             .foreachBatch(_overwrite_each_batch(f"{folder}/table"))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    finish([query])
    return spark.read.parquet(f"{folder}/table").select("period_id", "period_end_date", "late_rows", "late_amount")


def recurring_revenue_stream(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """The recurring-revenue detail produced as ledger lines arrive; dimensions are static lookups."""
    layout = ",".join(name for name, _ in detail_columns())
    folder = job_folder(spark, "recurring_revenue_stream", source, state_dir, layout)
    tables = AccountingTables.load(spark, source)
    return run_by_batch(spark, source, folder, lambda batch, of_batch: recurring_revenue_detail_frame(replace(
        tables, book_lines=of_batch(tables.book_lines, "internal_id", "line_id"), rev_plans=of_batch(tables.rev_plans, "journal_id"),
        txn_links=of_batch(tables.txn_links, "applying_id", "applying_line_id")), ledger=batch))


# ------------------------------------------------------------- DuckDB SQL
LEDGER_STREAM_DEDUP_SQL = """
SELECT DISTINCT ON (internal_id, line_id) internal_id, line_id, type, trandate, period_id, amount, last_modified
FROM gl_lines
"""

LATE_ENTRY_MONITOR_SQL = """
SELECT period_id, MAX(period_end_date) AS period_end_date, COUNT(*) AS late_rows,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS late_amount
FROM gl_lines WHERE date_diff('day', period_end_date, CAST(last_modified AS DATE)) > 30
GROUP BY 1
"""
