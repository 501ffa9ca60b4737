"""An accounting export stored so that its largest joins need no shuffle.

Every report joins ledger lines with book lines and links on the line key.
Stored in equally many buckets on that key, the three tables already lie where
these joins need them: Spark reads bucket by bucket and sends no row over the
network.  The work of sorting and shuffling is done once, when the export is
stored, instead of in every report.

The result is a catalog namespace, which all reports take as their source.
"""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.sources.state import state_root
from recurra.sources.tables import AccountingTables, load_table, snapshot_counts

# The columns that name a ledger line in each table joined on it.
LINE_KEYS = {
    "gl_lines": ("internal_id", "line_id"),
    "book_lines": ("internal_id", "line_id"),
    "txn_links": ("applying_id", "applying_line_id"),
}
# Rows of the ledger that one bucket holds, and the most buckets Spark accepts.  One task sorts a bucket:
# so many rows take about 450 MB there, which fits in memory, so that they are not written to disk twice.
ROWS_PER_BUCKET = 1_000_000
MOST_BUCKETS = 100_000


def fits_buckets(df: DataFrame, keys: tuple[str, ...], buckets: int) -> bool:
    """Whether no key holds more rows than an even bucket (or 1,000), so that no task must read a far larger one.

    A bucket is read by one task.  Counts are added up map-side, and two numbers come back.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.sum("n")).first()
    largest, total = counted[0] or 0, counted[1] or 0
    return largest <= max(total / buckets, 1000)


def bucket_count(rows: int) -> int:
    """Buckets for a ledger of so many rows."""
    return min(MOST_BUCKETS, max(1, -(-rows // ROWS_PER_BUCKET)))


def store_in_buckets(spark: SparkSession, source: str, namespace: str, buckets: int | None = None,
                     location: str | None = None) -> dict[str, bool]:
    """Store the accounting tables of ``source`` in the new ``namespace`` and say which ones lie in buckets.

    The ledger, its book lines and its links get ``buckets`` buckets on the line key (by default
    one for every ``ROWS_PER_BUCKET`` ledger lines); all other tables are stored as they are.  A
    table in which one key is repeated so often that its bucket would outgrow the rest is stored
    without buckets: reports then shuffle it as they do from a folder, where copies are
    counted before they travel.  Rows are kept as they are, repeats included.

    An existing namespace is never written to; the call fails instead.
    """
    tables = AccountingTables.load(spark, source)
    if buckets is None:
        buckets = bucket_count(tables.gl_lines.count())
    spark.sql(f"CREATE DATABASE `{namespace}`" + (f" LOCATION '{location}'" if location else ""))
    bucketed = {}
    for name in (f.name for f in fields(tables)):
        df, keys = getattr(tables, name), LINE_KEYS.get(name)
        bucketed[name] = keys is not None and fits_buckets(df, keys, buckets)
        if bucketed[name]:
            # Rows of a bucket meet in one task, which writes one file for it.
            writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        else:
            writer = df.write
        writer.format("parquet").saveAsTable(f"`{namespace}`.`{name}`")
    return bucketed


def accounting_bucketed_load(spark: SparkSession, source: str, namespace: str | None = None) -> DataFrame:
    """Store ``source`` in buckets and count the rows of every stored table.

    Without a name, the namespace gets a new one, beginning with ``ledger_``, and lies in the
    folder for durable state.
    """
    location = None
    if namespace is None:
        namespace = f"ledger_{uuid.uuid4().hex[:12]}"
        location = f"{state_root(spark)}/{namespace}"
    store_in_buckets(spark, source, namespace, location=location)
    return snapshot_counts({f.name: load_table(spark, namespace, f.name) for f in fields(AccountingTables)})
