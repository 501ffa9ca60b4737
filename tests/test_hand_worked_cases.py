"""Small inputs with expected values worked out by hand, one per business rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.functions.references import source_order_id, strict_source_order_id
from recurra.operators.lineage import RECOGNITION, REVALUATION
from recurra.operators.recognition import element_values, with_measures
from recurra.plans.budget import actual_vs_budget
from recurra.plans.churn import churn_summary
from recurra.plans.sales import sales_year_over_year

D = dt.date
M = Decimal

TRACED = T.StructType([
    T.StructField("case", T.StringType()),
    T.StructField("link_type", T.StringType()), T.StructField("link_applied_to_id", T.LongType()),
    T.StructField("link_amount", T.DecimalType(18, 2)), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("fxsubamount", T.DecimalType(18, 2)),
    T.StructField("period_start_date", T.DateType()), T.StructField("period_end_date", T.DateType()),
    T.StructField("element_start_date", T.DateType()), T.StructField("element_end_date", T.DateType()),
    T.StructField("sales_amount", T.DecimalType(18, 2)), T.StructField("exchange_rate", T.DecimalType(12, 6)),
    T.StructField("planned_period_id", T.LongType()), T.StructField("posting_period_id", T.LongType()),
    T.StructField("plan_amount", T.DecimalType(18, 2)), T.StructField("amount_line_level", T.DecimalType(18, 2)),
    T.StructField("rev_rec_start_date", T.DateType()), T.StructField("rev_rec_end_date", T.DateType()),
])

FEB, JAN = 2, 1


def _base(**change):
    row = dict(case="", link_type=RECOGNITION, link_applied_to_id=1, link_amount=None, amount=M("305.00"),
               fxsubamount=M("305.00"), period_start_date=D(2024, 2, 1), period_end_date=D(2024, 2, 29),
               element_start_date=D(2024, 1, 1), element_end_date=D(2024, 12, 31), sales_amount=M("3660.00"),
               exchange_rate=M("1"), planned_period_id=FEB, posting_period_id=FEB, plan_amount=M("3660.00"),
               amount_line_level=M("305.00"), rev_rec_start_date=D(2024, 1, 1), rev_rec_end_date=D(2024, 12, 31))
    row.update(change)
    return row


# (case, changes, full, revenue, catch-up, pre-recognition, adjusted MRR, adjusted catch-up)
RECOGNITION_CASES = [
    ("none", {}, 305, 305, 0, 0, None, None),
    ("plan 3000", dict(plan_amount=M("3000")), 305, 305, 0, 0, 290, None),
    ("plan 3000 planned Jan", dict(plan_amount=M("3000"), planned_period_id=JAN), 305, 0, 305, 0, None, 290),
    ("plan 3000 element ends 2023-12-31", dict(plan_amount=M("3000"), element_end_date=D(2023, 12, 31)),
     305, 305, 0, 0, None, None),
    ("plan 3000 period ends 2024-12-31", dict(plan_amount=M("3000"), period_end_date=D(2024, 12, 31)),
     305, 305, 0, 0, 310, None),
    ("rate NULL plan starts Feb", dict(exchange_rate=None, rev_rec_start_date=D(2024, 2, 1)),
     305, 305, 0, 0, 290, None),
    ("element starts Feb 15", dict(element_start_date=D(2024, 2, 15)), 305, 0, 0, 305, None, None),
    ("element start NULL", dict(element_start_date=None), 305, 0, 0, 0, None, None),
    ("revaluation 50, amount 0", dict(link_type=REVALUATION, link_amount=M("50"), amount=M("0")),
     50, 50, 0, 0, None, None),
    ("revaluation 50, amount -305, planned Jan",
     dict(link_type=REVALUATION, link_amount=M("50"), amount=M("-305"), planned_period_id=JAN),
     -50, -50, 305, 0, None, None),
    ("no link", dict(link_type=None, link_applied_to_id=None, element_start_date=None, element_end_date=None,
                     sales_amount=None, exchange_rate=None, planned_period_id=None, posting_period_id=None,
                     plan_amount=None, amount_line_level=None, rev_rec_start_date=None, rev_rec_end_date=None),
     0, 0, 0, 0, None, None),
]


def test_recognition_measures(spark):
    rows = [_base(case=c, **chg) for c, chg, *_ in RECOGNITION_CASES]
    df = element_values(spark.createDataFrame(rows, TRACED))
    names = ["full_recognized_amount", "revenue_amount", "catch_amount", "pre_rec_amount",
             "adjusted_mrr_amount", "adjusted_catch_up_amount", "non_rev_rec_amount"]
    got = {r["case"]: r for r in with_measures(df, names).collect()}
    for case, _, full, rev, catch, pre, adj, adj_cu in RECOGNITION_CASES:
        r = got[case]
        assert r.full_recognized_amount == full, case
        assert r.revenue_amount == rev, case
        assert r.catch_amount == catch, case
        assert r.pre_rec_amount == pre, case
        assert (r.adjusted_mrr_amount is None) == (adj is None), case
        if adj is not None:
            assert r.adjusted_mrr_amount == pytest.approx(adj), case
        assert (r.adjusted_catch_up_amount is None) == (adj_cu is None), case
        if adj_cu is not None:
            assert r.adjusted_catch_up_amount == pytest.approx(adj_cu), case
    assert got["no link"].non_rev_rec_amount == M("305.00")
    assert got["none"].non_rev_rec_amount == 0


def test_sales_year_over_year_ranges(spark):
    dates = [D(2024, 2, 29), D(2023, 3, 1), D(2023, 2, 28), D(2022, 1, 1), D(2021, 12, 31), D(2024, 3, 1), None]
    sales = spark.createDataFrame([(d, M("100"), M("1")) for d in dates],
                                  "trandate date, revenue_amount decimal(18,2), cogs_amount decimal(18,2)")
    got = sorted(((r.trandate, int(r.current_year_revenue_amount), int(r.previous_year_revenue_amount))
                  for r in sales_year_over_year(sales, "20230101", "20240229").collect()), key=str)
    assert got == sorted([(D(2024, 2, 29), 100, 0), (D(2023, 3, 1), 100, 0), (D(2023, 2, 28), 100, 0),
                          (D(2023, 2, 28), 0, 100), (D(2022, 1, 1), 0, 100)], key=str)


def test_budget_masks_and_null_currency(spark):
    rows = [("a", D(2024, 3, 1), "CAN"), ("b", D(2024, 3, 1), "USD"), ("c", D(2024, 3, 1), "CAD"),
            ("d", D(2024, 3, 1), None), ("e", D(2024, 2, 1), "USD"), ("f", D(2023, 3, 1), None),
            ("g", D(2022, 3, 1), "USD"), ("h", None, "USD")]
    df = spark.createDataFrame([(k, p, c, M("1"), M("200"), M("1")) for k, p, c in rows],
                               "k string, period_start_date date, subsidiary_base_currency string, "
                               "actual decimal(18,2), fxsubactual decimal(18,2), budget decimal(18,2)")
    out = {r.k: r for r in actual_vs_budget(df, "20240101", "20240331", M("1.25")).collect()}
    want = {"a": (200, 200, 0, 0), "b": (250, 250, 0, 0), "c": (250, 250, 0, 0), "d": (250, 200, 0, 0),
            "e": (0, 250, 0, 0), "f": (0, 0, 250, 200), "g": (0, 0, 0, 0), "h": (0, 0, 0, 0)}
    for k, (month, ytd, ly_month, ly_ytd) in want.items():
        r = out[k]
        assert (r.previous_month_actual_budgetfx, r.year_to_date_actual_budgetfx,
                r.ly_previous_month_actual_budgetfx, r.ly_year_to_date_actual_budgetfx) == (month, ytd, ly_month,
                                                                                          ly_ytd), k
    assert "actual" not in out["a"].asDict() and "k" in out["a"].asDict()


def test_churn_windows_around_month_start_end(spark):
    rows = [(D(2024, 6, 1), None), (D(2024, 3, 1), 10.0), (D(2024, 2, 1), 10.0), (D(2023, 6, 1), 10.0),
            (D(2022, 6, 1), 10.0), (D(2022, 5, 1), 10.0), (D(2022, 4, 1), 10.0)]
    bridge = spark.createDataFrame(rows, "period_start_date date, v double")
    out = {r.period_start_date: r for r in churn_summary(bridge, "20240101", "20240601", [("X", "v")]).collect()}
    assert D(2022, 4, 1) not in out
    expect = {D(2024, 6, 1): (None, None, 0), D(2024, 3, 1): (10, 10, 0), D(2024, 2, 1): (0, 10, 0),
              D(2023, 6, 1): (0, 10, 10), D(2022, 6, 1): (0, 0, 10), D(2022, 5, 1): (0, 0, 0)}
    for day, (m3, m12, m13) in expect.items():
        r = out[day]
        assert (r.value_3_month, r.value_12_month, r.value_13_month) == (m3, m12, m13), day
    assert out[D(2024, 3, 1)].last_day_of_the_month == D(2024, 3, 31)
    assert out[D(2024, 3, 1)].End_Date == "20240601" and out[D(2024, 3, 1)].Start_Date == "20240101"


@pytest.mark.parametrize("reference, order", [
    ("SalesOrd_42", 42), ("a_b_42", 42), ("manual", None), (None, None), ("a_1,b_2", None), ("a_", None),
    ("SalesOrd_+7", 7), ("SalesOrd_99999999999999999999", None),
])
def test_source_order_reference(spark, reference, order):
    df = spark.createDataFrame([Row(ref=reference)], "ref string")
    assert df.select(source_order_id(F.col("ref")).alias("id")).first().id == order


def test_strict_reference_fails_naming_the_element(spark):
    df = spark.createDataFrame([(7, "a_1,b_2")], "element_id long, ref string")
    with pytest.raises(Exception, match="revenue element 7"):
        df.select(strict_source_order_id(F.col("ref"), F.col("element_id"))).collect()
    ok = spark.createDataFrame([(8, "SalesOrd_5"), (9, None), (10, "manual")], "element_id long, ref string")
    assert [r[0] for r in ok.select(strict_source_order_id(F.col("ref"), F.col("element_id"))).collect()] == \
        [5, None, None]


def test_trailing_months_boundary(spark):
    from recurra.operators.filters import filter_trailing_months
    days = [D(2023, 5, 1), D(2023, 5, 30), D(2023, 6, 1), D(2025, 6, 30), D(2025, 7, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "period_start_date date")
    kept = sorted(r[0] for r in filter_trailing_months(df, "period_start_date", "20250630", 25).collect())
    assert kept == [D(2023, 5, 30), D(2023, 6, 1), D(2025, 6, 30)]
