"""Physical plan shape of the reports, and loading with declared schemas."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recurra.plans import forecast, history, ledger
from recurra.plans.budget import actual_vs_budget
from recurra.plans.churn import churn_summary
from recurra.plans.sales import sales_year_over_year
from recurra.sources.tables import AccountingTables, SchemaMismatch, accounting_snapshot_load, conform, snapshot_counts
from recurra.streaming import ledger_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(spark, folder, name, **columns):
    return spark.read.parquet(f"{folder}/{name}.parquet").select(
        *[F.col(src).cast(t).alias(dst) if t else F.col(src).alias(dst) for dst, (src, t) in columns.items()])


def test_reportable_filters_reach_the_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(ledger.reportable_recurring_lines(spark, tiny))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(is_posting), IsNotNull(account_type)" in plan
    assert "EqualTo(account_type,Income)" in plan


def test_sales_and_budget_do_not_shuffle_stored_input(spark, tiny):
    sales = _stored(spark, tiny, "lineitem", trandate=("l_shipdate", "date"),
                    revenue_amount=("l_extendedprice", "decimal(18,2)"), cogs_amount=("l_tax", "decimal(18,2)"))
    assert "Exchange" not in _plan(sales_year_over_year(sales, "20000101", "20000630"))
    budget = _stored(spark, tiny, "orders", period_start_date=("o_orderdate", "date"),
                     subsidiary_base_currency=("o_orderpriority", None),
                     actual=("o_totalprice", "decimal(18,2)"), fxsubactual=("o_totalprice", "decimal(18,2)"),
                     budget=("o_totalprice", "decimal(18,2)"))
    assert "Exchange" not in _plan(actual_vs_budget(budget, "20000101", "20000630", Decimal("1.25")))


def test_churn_summary_shuffles_once(spark, tiny):
    bridge = _stored(spark, tiny, "orders", period_start_date=("o_orderdate", "date"),
                     Beginning_revenue=("o_totalprice", None), Churn=("o_totalprice", None),
                     Downsell=("o_totalprice", None), Upsell=("o_totalprice", None),
                     Net_Retention_In_Month=("o_totalprice", None), New_Customers=("o_totalprice", None),
                     Ending_MRR=("o_totalprice", None), Percentage_Net_Retention_In_Month=("o_totalprice", None),
                     Usage_Revenue=("o_totalprice", None), VBS_amount=("o_totalprice", None),
                     Borrowing_Base_Revenue=("o_totalprice", None))
    plan = _plan(churn_summary(bridge, "20000101", "20000630"))
    assert plan.count("Exchange") == 1 and "Expand" in plan


def test_conform_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "internal_id int, name string")
    with pytest.raises(SchemaMismatch, match="subsidiaries: required column name_no_hierarchy"):
        conform(df, "subsidiaries")
    bad = spark.createDataFrame([(1, "x", "y", 5)], "internal_id long, name string, name_no_hierarchy string, "
                                                    "base_currency int")
    with pytest.raises(SchemaMismatch, match="subsidiaries: column base_currency has type int"):
        conform(bad, "subsidiaries")


def test_conform_casts_and_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "n", "s", "CAN", True)],
                               "internal_id int, name string, name_no_hierarchy string, base_currency string, "
                               "is_elimination boolean")
    out = conform(df, "subsidiaries")
    assert dict(out.dtypes)["internal_id"] == "bigint" and "is_elimination" in out.columns


def test_snapshot_counts_are_stable(spark, tiny):
    first = {r.table_name: (r.row_count, r.distinct_row_count) for r in accounting_snapshot_load(spark, tiny).collect()}
    again = {r.table_name: (r.row_count, r.distinct_row_count) for r in accounting_snapshot_load(spark, tiny).collect()}
    assert first == again and len(first) == 12
    assert all(d <= n for n, d in first.values())


def test_snapshot_counts_tell_rows_apart_by_hashes(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), (None, None), ("", None), ("ab", "c"), ("a", "bc")],
                                 "name string, memo string")
    counted = snapshot_counts({"notes": rows})
    assert [tuple(r) for r in counted.collect()] == [("notes", 7, 6)]
    shuffles = [line for line in _plan(counted).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("name#" in line or "memo#" in line for line in shuffles)


def test_snapshot_load_fails_on_mistyped_column(spark, tiny, tmp_path):
    src = tmp_path / "src"
    for name in AccountingTables.__dataclass_fields__:
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name == "sub_contracts":
            df = df.withColumn("renewal_transaction_id", F.col("renewal_transaction_id").cast("string"))
        df.write.parquet(str(src / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="sub_contracts: column renewal_transaction_id has type string"):
        accounting_snapshot_load(spark, str(src))


def test_micro_batches_hold_only_what_reports_read(spark, tiny, tmp_path):
    """A micro-batch reads all that its stream holds, so the stream is cut down to reportable lines and their columns."""
    seen = []

    def rows_of(batch, of_batch):
        seen.append((batch.columns, batch.where("account_type <> 'Income' OR NOT is_posting").count()))
        return batch.select("internal_id")

    ledger_stream.run_by_batch(spark, tiny, str(tmp_path), rows_of)
    assert seen == [(list(ledger.LEDGER_COLUMNS), 0)]


def test_customer_history_is_not_replicated(spark, tiny):
    """Contracts look up their customer's history, which is far larger, without copying it to many tasks."""
    lines = ledger.weighted_lines(*[spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("gl_lines", "book_lines")])
    assert "explode" not in _plan(forecast.contract_features(spark.read.parquet(f"{tiny}/sub_contracts.parquet"), lines))
