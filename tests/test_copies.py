"""Lines and headers repeated many times: exact results, spread over tasks, never expanded by a sum."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, expand_copies

# Made up for the test: a line and a header that the export delivered this many times.
TIMES = 20_000


def by_task(df):
    return Counter(r[0] for r in df.select(F.spark_partition_id()).collect())


def test_few_copies_are_expanded_without_a_shuffle(spark):
    df = spark.range(5).withColumn(COPIES, F.col("id") + 1)
    assert "Exchange" not in expand_copies(df, ("id",), False)._jdf.queryExecution().executedPlan().toString()
    assert Counter(r["id"] for r in expand_copies(df, ("id",), True).collect()) == {i: i + 1 for i in range(5)}
