"""Stored results that are replaced as a whole.

Overwriting a folder first empties it, so a reader may find nothing or half a
table, and a run that stops leaves it so.  Here every run writes a version of
its own and then publishes it with one small file: readers see all of the old
version until they see all of the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_PUBLISHED = "number long, version string"


def _published(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    try:
        latest = spark.read.schema(_PUBLISHED).parquet(f"{folder}/published").orderBy("number", "version", ascending=False).first()
    except AnalysisException:  # nothing was published yet
        return None
    return None if latest is None else tuple(latest)


def read_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The version of the table under ``folder`` that was published last."""
    latest = _published(spark, folder)
    if latest is None:
        raise FileNotFoundError(f"no table has been published under {folder}")
    return spark.read.parquet(f"{folder}/versions/{latest[1]}")


def replace_stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the new version of the table under ``folder`` and return it as stored.

    Earlier versions stay for whoever still reads them.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{folder}/versions/{version}")
    latest = _published(spark, folder)
    number = 1 if latest is None else latest[0] + 1
    spark.createDataFrame([(number, version)], _PUBLISHED).coalesce(1).write.mode("append").parquet(f"{folder}/published")
    return read_stored(spark, folder)
