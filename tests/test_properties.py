"""Properties of the operators, checked against brute-force versions on built or small inputs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from recurra.operators.joins import left_lookup
from recurra.operators.sampling import stratified_sample
from recurra.plans import analytics, forecast, ledger
from recurra.sources.tables import AccountingTables
from recurra.streaming import ledger_stream

from .oracle import assert_same_rows, duck, normalized


# ------------------------------------------------------------------ joins
def _lookup_inputs(spark):
    # Made-up keys: key 1 is hot (a third of the rows), some keys are NULL, key 9 names no right row.
    left = [(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 10)) for i in range(300)]
    right = [(k, f"r{k}") for k in range(9)] + [(3, "r3-second"), (None, "null-key")]
    return (spark.createDataFrame(left, "id long, k long"), spark.createDataFrame(right, "rk long, v string"))


@pytest.mark.parametrize("mode", ["broadcast", "spread", "salted"])
def test_left_lookup_paths_agree_with_plain_join(spark, mode):
    left, right = _lookup_inputs(spark)
    plain = left.join(right, left.k == right.rk, "left").collect()
    kwargs = {"broadcast": dict(broadcast_rows=1000), "spread": dict(broadcast_rows=False),
              "salted": dict(broadcast_rows=False, hot_key_buckets=8)}[mode]
    got = left_lookup(left, right, [("k", "rk")], row_hash=("id",), **kwargs).collect()
    assert normalized(got) == normalized(plain)


def test_left_lookup_rejects_overlapping_names(spark):
    left, right = _lookup_inputs(spark)
    with pytest.raises(ValueError):
        left_lookup(left, right.withColumnRenamed("v", "id"), [("k", "rk")])


# --------------------------------------------------------------- sampling
def test_stratified_sample_draws_exact_counts(spark):
    # Made-up strata: one holding most rows, a NULL stratum, and rows repeated many times.
    rows = [("hot", i % 400, float(i)) for i in range(2000)] + [(None, i, 1.0) for i in range(37)] + \
        [("copies", 1, 5.0)] * 50 + [("small", i, 2.0) for i in range(3)]
    df = spark.createDataFrame(rows, "stratum string, id long, amount double")
    fraction = 0.05
    out = stratified_sample(df, "stratum", ["id", "amount"], fraction, seed=11, buckets=64).collect()
    sizes = Counter(r[0] for r in rows)
    drawn = Counter(r.stratum for r in out)
    for stratum, n in sizes.items():
        assert drawn[stratum] == math.ceil(fraction * n), stratum
    available = Counter(rows)
    for row, k in Counter((r.stratum, r.id, r.amount) for r in out).items():
        assert k <= available[row]
    again = stratified_sample(df, "stratum", ["id", "amount"], fraction, seed=11, buckets=64).collect()
    assert normalized(out) == normalized(again)


def test_audit_sample_on_ledger(spark, tiny):
    out = analytics.ledger_audit_sample(spark, tiny).collect()
    lines = ledger.reportable_recurring_lines(spark, tiny).collect()
    sizes = Counter(r.account_num for r in lines)
    drawn = Counter(r.account_num for r in out)
    assert drawn == Counter({a: math.ceil(0.01 * n) for a, n in sizes.items()})
    pool = Counter((r.account_num, r.internal_id, r.line_id, r.period_start_date, r.amount) for r in lines)
    for row, k in Counter((r.account_num, r.internal_id, r.line_id, r.period_start_date, r.amount)
                          for r in out).items():
        assert k <= pool[row]


# ------------------------------------------------------------ approximate
def test_approx_distinct_within_five_percent(spark, tiny):
    got = {r.period_start_date: r.distinct_customers
           for r in analytics.approx_distinct_customers_by_month(spark, tiny).collect()}
    exact = {r[0]: r[1] for r in duck(tiny).execute(analytics.APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_approx_quantiles_within_rank_tolerance(spark, tiny):
    lines = ledger.reportable_recurring_lines(spark, tiny).collect()
    groups = {}
    for r in lines:
        groups.setdefault(r.account_num, []).append(float(r.amount))
    out = {r.account_num: r for r in analytics.approx_amount_quantiles_by_account(spark, tiny).collect()}
    assert set(out) == set(groups)
    for account, values in groups.items():
        values.sort()
        n = len(values)
        r = out[account]
        assert r.line_count == n
        for q, got in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1), (account, q)


# ------------------------------------------------------------ chain walks
def _brute_successors(edges, nodes):
    out = {}
    for start in nodes:
        best = {}
        stack = [(start, 0, (start,))]
        while stack:
            cur, hops, path = stack.pop()
            steps = [d for s, d in edges if s == cur and d not in path]
            if not steps:
                best[cur] = min(best.get(cur, hops), hops)
            for d in steps:
                stack.append((d, hops + 1, path + (d,)))
        for final, hops in best.items():
            out[(start, final)] = hops
    return out


# ---------------------------------------------------------- MRR and models
def test_copies_are_drawn_as_separate_rows(spark):
    rows = spark.createDataFrame([("s", "copy")] * 500 + [("s", f"row {i}") for i in range(500)], "stratum string, value string")
    drawn = [stratified_sample(rows, "stratum", ["value"], 0.02, seed).where("value = 'copy'").count() for seed in range(8)]
    assert 50 <= sum(drawn) <= 110 and max(drawn) < 20  # 80 are due in all


def test_forecast_covers_twelve_months_per_subsidiary(spark, tiny):
    out = forecast.recurring_revenue_forecast(spark, tiny).collect()
    per_sub = Counter(r.subsidiary_id for r in out)
    assert per_sub and set(per_sub.values()) == {12}
    assert all(r.forecast_amount >= r.scheduled_amount for r in out)


def _risk_inputs(spark, customers=240):
    """Made-up contracts: customers whose revenue was falling before a contract began reject its renewal."""
    day = lambda year, month: dt.date(year, month, 1)
    contracts, lines = [], []
    for c in range(customers):
        falling = c % 3 == 0
        contracts.append((c, f"C{c}", c, "Renewal Rejected" if falling else "Renewed", day(2024, 1), day(2024, 12)))
        lines += [(c, day(2023, m), Decimal(100 + c % 7 + (-8 * m if falling else 2 * m)), 1) for m in range(1, 13)]
    return (spark.createDataFrame(contracts, "internal_id long, contract_number string, customer_id long, status string,"
                                             " start_date date, end_date date"),
            spark.createDataFrame(lines, "entity_id long, period_start_date date, amount decimal(18,2), _copies long"))


def test_renewal_risk_finds_the_cause_on_held_out_contracts(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    feats = forecast.contract_features(*_risk_inputs(spark))
    model = forecast.risk_model().fit(feats.where("contract_id % 4 != 0"))
    held_out = model.transform(feats.where("contract_id % 4 = 0"))
    assert BinaryClassificationEvaluator(labelCol="label").evaluate(held_out) >= 0.95
    scores = forecast.renewal_risk_scores(spark, os.path.join(data_root, "sf0.01")).collect()
    assert scores and all(0.0 <= r.risk_score <= 1.0 for r in scores)


def test_risk_features_hold_nothing_later_than_the_contract(spark):
    contracts, lines = _risk_inputs(spark, 12)
    later = lines.withColumns({"period_start_date": F.add_months("period_start_date", 12), "amount": F.col("amount") * -5})
    renewal = contracts.withColumns({"internal_id": F.col("internal_id") + 100, "start_date": F.lit(dt.date(2025, 2, 1)),
                                     "end_date": F.lit(dt.date(2025, 12, 1))})
    first = forecast.contract_features(contracts, lines)
    both = forecast.contract_features(contracts.unionByName(renewal), lines.unionByName(later))
    assert normalized(both.where("contract_id < 100").collect()) == normalized(first.collect())
    # The renewal knows the first contract's outcome, which was settled when it ended.
    assert {(r.customer_id % 3 == 0, r.prior_lost, r.prior_renewed, r.active_months) for r in both.where("contract_id >= 100").collect()} == {
        (True, 1.0, 0.0, 24.0), (False, 0.0, 1.0, 24.0)}


# ------------------------------------------------------ streaming, refresh
def test_stream_restart_neither_loses_nor_repeats(spark, tiny, tmp_path):
    first = ledger_stream.revenue_stream_by_period(spark, tiny, str(tmp_path)).collect()
    again = ledger_stream.revenue_stream_by_period(spark, tiny, str(tmp_path)).collect()
    assert normalized(first) == normalized(again)
    assert_same_rows(first, duck(tiny).execute(ledger.REVENUE_BY_PERIOD_ACCOUNT_SQL).fetchall(), "stream")


def test_dedup_stream_drops_late_copies(spark, tiny, tmp_path):
    src = tmp_path / "src"
    gl = spark.read.parquet(f"{tiny}/gl_lines.parquet")
    os.makedirs(src / "gl_lines.parquet")
    first = gl.where(F.col("line_id") % 2 == 0)
    first.write.mode("append").parquet(str(src / "gl_lines.parquet"))
    state = str(tmp_path / "state")
    ledger_stream.ledger_stream_dedup(spark, str(src), state)
    # A later delivery: the other lines plus copies of lines already written.
    gl.write.mode("append").parquet(str(src / "gl_lines.parquet"))
    out = ledger_stream.ledger_stream_dedup(spark, str(src), state).collect()
    keys = Counter((r.internal_id, r.line_id) for r in out)
    assert set(keys.values()) == {1}
    assert len(keys) == gl.select("internal_id", "line_id").distinct().count()


def test_collapse_copies_round_trip_and_guard(spark):
    from recurra.operators.copies import collapse_copies, expand_copies
    # Made-up lines: one repeated many times, one NULL amount, one single.
    rows = [(1, 1, 10.0)] * 40 + [(1, 2, None)] * 2 + [(2, 1, 5.0)]
    df = spark.createDataFrame(rows, "internal_id long, line_id long, amount double")
    collapsed = collapse_copies(df, ("internal_id", "line_id"), ["internal_id", "line_id", "amount"])
    assert collapsed.count() == 3
    for hot in (False, True):
        assert normalized(expand_copies(collapsed, ("internal_id", "line_id"), hot).collect()) == normalized(rows)
    differing = spark.createDataFrame([(1, 1, 10.0), (1, 1, 11.0)], "internal_id long, line_id long, amount double")
    with pytest.raises(Exception, match="are not copies"):
        collapse_copies(differing, ("internal_id", "line_id"), ["amount"]).collect()


def test_stream_updates_reported_periods_with_late_rows(spark, tiny, tmp_path):
    src = tmp_path / "src"
    gl = spark.read.parquet(f"{tiny}/gl_lines.parquet")
    cut = gl.selectExpr("percentile_approx(last_modified, 0.5)").first()[0]
    for name in AccountingTables.__dataclass_fields__:
        if name != "gl_lines":
            spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(str(src / f"{name}.parquet"))
    gl.where(F.col("last_modified") <= F.lit(cut)).write.parquet(str(src / "gl_lines.parquet"))
    state = str(tmp_path / "state")
    first = {(r.period_start_date, r.account_num): r.line_count
             for r in ledger_stream.revenue_stream_by_period(spark, str(src), state).collect()}
    # The rest of the ledger arrives later, including lines entered long after their period closed.
    gl.where(F.col("last_modified") > F.lit(cut)).write.mode("append").parquet(str(src / "gl_lines.parquet"))
    final = ledger_stream.revenue_stream_by_period(spark, str(src), state).collect()
    assert_same_rows(final, duck(tiny).execute(ledger.REVENUE_BY_PERIOD_ACCOUNT_SQL).fetchall(), "late rows")
    updated = {(r.period_start_date, r.account_num) for r in final
               if (r.period_start_date, r.account_num) in first and r.line_count > first[(r.period_start_date, r.account_num)]}
    assert updated


def test_size_checks_count_each_table_up_to_the_limit(spark):
    from recurra.operators.joins import fits_broadcast, fits_broadcast_each
    small, large = spark.range(5), spark.range(50)
    assert fits_broadcast_each({"small": small, "large": large, "empty": spark.range(0)}, max_rows=10) == {
        "small": True, "large": False, "empty": True}
    assert fits_broadcast(small, 5) and not fits_broadcast(small, 4)
