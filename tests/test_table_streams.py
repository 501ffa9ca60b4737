"""Landing the accounting tables: folder and namespace, late files, stops and broken schemas."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recurra.sources.tables import ACCOUNTING_TABLES, SchemaMismatch, accounting_snapshot_load, load_table
from recurra.streaming.ledger_stream import matching_batch, revenue_stream_by_period
from recurra.streaming.table_streams import accounting_stream_load, land_tables


def counts(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def namespace(spark, odd):
    spark.sql("CREATE DATABASE IF NOT EXISTS landing_test")
    for name in ACCOUNTING_TABLES:
        spark.read.parquet(f"{odd}/{name}.parquet").write.mode("overwrite").saveAsTable(f"landing_test.{name}")
    yield "landing_test"
    spark.sql("DROP DATABASE landing_test CASCADE")


def test_folder_and_namespace_land_alike(spark, odd, namespace, tmp_path):
    want = counts(accounting_snapshot_load(spark, odd))
    assert counts(accounting_stream_load(spark, odd, str(tmp_path / "a"))) == want
    assert counts(accounting_stream_load(spark, namespace, str(tmp_path / "b"))) == want
    assert counts(accounting_snapshot_load(spark, namespace)) == want


def test_late_files_and_replayed_batches_land_once(spark, odd, tmp_path):
    source, state = tmp_path / "source", str(tmp_path / "state")
    rows = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("gl_lines", "txn_links")}
    for step in range(3):
        for name, df in rows.items():
            part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == step)
            part.write.mode("append").parquet(str(source / f"{name}.parquet"))
        landed = land_tables(spark, str(source), state, tuple(rows), max_files_per_trigger=1)
        if step == 1:  # as if stopped after writing the last batch, before noting that it is done
            for name in rows:
                last = max((Path(state) / "progress" / name / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
                os.remove(last)
                os.remove(last.with_name(f".{last.name}.crc"))
    for name, df in rows.items():
        got = load_table(spark, landed, name)
        assert got.columns == df.columns
        assert got.exceptAll(load_table(spark, odd, name)).isEmpty() and got.count() == df.count()


def test_broken_schema_fails_before_landing(spark, odd, tmp_path):
    ledger = spark.read.parquet(f"{odd}/gl_lines.parquet")
    for number, broken in enumerate((ledger.drop("amount"), ledger.withColumn("amount", F.lit("1.0")))):
        ledger_folder = tmp_path / f"source{number}"
        broken.write.parquet(str(ledger_folder / "gl_lines.parquet"))
        with pytest.raises(SchemaMismatch, match="gl_lines.*amount"):
            land_tables(spark, str(ledger_folder), str(tmp_path / "state"), ("gl_lines",))
    assert not (tmp_path / "state").exists()


def test_reports_stream_from_a_namespace_and_from_landed_tables(spark, odd, namespace, tmp_path):
    want = counts(revenue_stream_by_period(spark, odd, str(tmp_path / "a")))
    assert want and counts(revenue_stream_by_period(spark, namespace, str(tmp_path / "b"))) == want
    landed = land_tables(spark, odd, str(tmp_path / "c"), ("gl_lines", "book_lines"))
    assert counts(revenue_stream_by_period(spark, landed, str(tmp_path / "d"))) == want


def test_batch_shuffles_only_rows_of_its_lines(spark, odd):
    ledger, books = load_table(spark, odd, "gl_lines"), load_table(spark, odd, "book_lines")
    batch = ledger.where("internal_id % 50 = 0")
    kept = matching_batch(batch)(books, "internal_id", "line_id")
    lines = {tuple(r) for r in batch.select("internal_id", "line_id").collect()}
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted((tuple(r) for r in books.collect() if (r["internal_id"], r["line_id"]) in lines), key=repr)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
