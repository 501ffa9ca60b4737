"""The accounting tables as streams, and their landing in stored tables.

A source is a folder or a catalog namespace, as for :mod:`recurra.sources.tables`,
and its columns are checked and cast the same way.  Landed tables lie in a
folder that is itself such a source: reports and streams can read from it.

Each table has its own query.  A micro-batch takes files that no earlier one
took, and the file sink commits a batch's files by its number, so a batch
replayed after a stop lands once.  Repeated rows of the source stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recurra.sources.state import job_folder
from recurra.sources.tables import (ACCOUNTING_TABLES, DECLARED_COLUMNS, conform, is_folder, load_table,
                                    snapshot_counts, table_location)


def _is_single_file(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile()


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``source`` as a stream of its files, those there now and those that arrive later.

    Accounting tables are conformed to their declared schema, so a missing or
    mistyped column fails before the stream starts.  A view cannot be streamed.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(source):
        location = table_location(source, name)
        reader = reader.schema(spark.read.parquet(location).schema)
        # A file stream takes a folder or a pattern, so a single file is named by a pattern.
        stream = reader.parquet(f"{location[:-1]}[{location[-1]}]" if _is_single_file(spark, location) else location)
    else:
        stream = reader.table(f"{source}.{name}")
    return conform(stream, name) if name in DECLARED_COLUMNS else stream


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has taken all that has arrived; when one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def land_tables(spark: SparkSession, source: str, folder: str, names: Sequence[str] = ACCOUNTING_TABLES,
                max_files_per_trigger: int | None = None) -> str:
    """Append what has arrived in each table of ``source`` since the last run; returns the folder of landed tables.

    ``folder`` also keeps each table's progress, so a later call with the same one
    goes on where the last stopped, whether that ended well or not.
    """
    streams = {name: stream_table(spark, source, name, max_files_per_trigger) for name in names}
    landed = f"{folder}/tables"
    finish([stream.writeStream.format("parquet").outputMode("append").queryName(f"land {name}")
            .option("path", table_location(landed, name)).option("checkpointLocation", f"{folder}/progress/{name}")
            .trigger(availableNow=True).start() for name, stream in streams.items()])
    return landed


def accounting_stream_load(spark: SparkSession, source: str, state_dir: str | None = None) -> DataFrame:
    """Land the twelve accounting tables of ``source`` as streams; row counts of each landed table."""
    landed = land_tables(spark, source, job_folder(spark, "accounting_stream_load", source, state_dir))
    return snapshot_counts({name: load_table(spark, landed, name) for name in ACCOUNTING_TABLES})
