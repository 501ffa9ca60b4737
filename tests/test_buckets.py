"""Accounting tables stored in buckets: same reports, and no shuffle where lines meet books and links."""

from __future__ import annotations

import contextlib
import uuid

import pytest
from pyspark.errors import AnalysisException

from recurra.operators.lineage import attach_recognition_links
from recurra.plans.ledger import collapsed_reportable_lines
from recurra.plans.recognition import recognition_chain
from recurra.sources.buckets import accounting_bucketed_load, bucket_count, store_in_buckets
from recurra.sources.tables import ACCOUNTING_SNAPSHOT_LOAD_SQL, AccountingTables

from .oracle import assert_same_rows, duck, normalized


@contextlib.contextmanager
def shuffle_joins(spark):
    """Joins as for tables too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def linked_lines(spark, source):
    tables = AccountingTables.load(spark, source)
    return attach_recognition_links(collapsed_reportable_lines(tables.gl_lines, tables.book_lines), tables.txn_links)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_ledger_joins_do_not_shuffle(spark, tiny):
    namespace = f"buckets_{uuid.uuid4().hex}"
    stored = store_in_buckets(spark, tiny, namespace, buckets=4)
    assert {name for name, ok in stored.items() if ok} == {"gl_lines", "book_lines", "txn_links"}
    with shuffle_joins(spark):
        assert exchanges(linked_lines(spark, tiny)) >= 3
        assert exchanges(linked_lines(spark, namespace)) == 0
        assert normalized(linked_lines(spark, namespace).collect()) == normalized(linked_lines(spark, tiny).collect())
        assert normalized(recognition_chain(spark, namespace).collect()) == normalized(recognition_chain(spark, tiny).collect())
    with pytest.raises(AnalysisException):
        store_in_buckets(spark, tiny, namespace)


def test_a_bucket_is_small_enough_to_sort_in_memory():
    # 450 bytes a row while it is sorted, and 800 MB for a task of an executor with four cores and 10 GB.
    for rows in (0, 1_500_000, 26_730_700, 160_384_200):
        assert rows / bucket_count(rows) * 450 <= 600e6


def test_counts_of_stored_tables(spark, odd):
    assert_same_rows(accounting_bucketed_load(spark, odd).collect(), duck(odd).execute(ACCOUNTING_SNAPSHOT_LOAD_SQL).fetchall(),
                     "stored tables")


def test_line_repeated_very_often_is_not_put_in_one_bucket(spark, tiny, tmp_path):
    """Made up for the test: one ledger line is delivered 5,000 more times."""
    for name in AccountingTables.__dataclass_fields__:
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name == "gl_lines":
            df = df.unionByName(df.limit(1).crossJoin(spark.range(5000)).drop("id"))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    namespace = f"buckets_{uuid.uuid4().hex}"
    stored = store_in_buckets(spark, str(tmp_path), namespace, buckets=8)
    assert not stored["gl_lines"] and stored["txn_links"]
    assert spark.table(f"{namespace}.gl_lines").count() == spark.read.parquet(f"{tmp_path}/gl_lines.parquet").count()
