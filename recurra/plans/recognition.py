"""The recognition chain and the measures classified on it.

The chain walks each posted income ledger line to its recognition links,
the arrangement line each link applies to, that line's revenue element, and
the Actual plan rows of the element posted by the line's own journal in the
line's period.  Each measure query returns one row per chain row.

Plan: the arrangement and element meet first, at arrangement grain; the
ledger-grain frame then takes three shuffles (links, arrangement context,
plan), each on keys with no hot value.  Unlinked lines carry NULL keys; the
joins route them by a row hash instead of sending all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, collapse_copies, expand_copies, has_hot_copies, row_count
from recurra.operators.filters import filter_posted_income
from recurra.operators.lineage import (REVALUATION, arrangement_elements, attach_actual_plan,
                                       attach_arrangement, attach_recognition_links)
from recurra.operators.recognition import MEASURES, with_measure_inputs
from recurra.plans.ledger import LINE_KEY
from recurra.sources.tables import load_table

CHAIN_COLUMNS = ("internal_id", "line_id", "period_id", "period_start_date", "period_end_date", "amount",
                 "fxsubamount", "link_type", "link_amount", "arrangement_id", "arrangement_line_id",
                 "element_id", "element_start_date", "element_end_date", "sales_amount", "exchange_rate",
                 "plan_id", "plan_number", "planned_period_id", "posting_period_id", "plan_amount",
                 "amount_line_level", "rev_rec_start_date", "rev_rec_end_date")


# Ledger columns the chain reads.  Ledger rows sharing (internal_id, line_id) are copies.
CHAIN_LEDGER_COLUMNS = ("internal_id", "line_id", "period_id", "period_start_date", "period_end_date", "amount",
                        "fxsubamount")


def trace_chain(ledger_lines: DataFrame, links: DataFrame, arrangements: DataFrame, elements: DataFrame,
                plans: DataFrame) -> DataFrame:
    """Ledger lines -> links -> arrangement and element -> Actual plan rows (all left joins).

    Exact copies of a ledger line travel as one row with a weight
    (:mod:`recurra.operators.copies`), pre-aggregated before the first shuffle.
    """
    lines = collapse_copies(ledger_lines, LINE_KEY, CHAIN_LEDGER_COLUMNS)
    linked = attach_recognition_links(lines, links)
    return attach_actual_plan(attach_arrangement(linked, arrangement_elements(arrangements, elements)), plans)


def weighted_chain(spark: SparkSession, source: str) -> DataFrame:
    """The traced frame of all posted income lines, every column kept, copies of a line as one weighted row."""
    names = ("gl_lines", "txn_links", "rev_arrangements", "rev_elements", "rev_plans")
    gl, links, arr, el, plans = [load_table(spark, source, n) for n in names]
    return with_measure_inputs(trace_chain(filter_posted_income(gl), links, arr, el, plans))


def chain_rows(spark: SparkSession, source: str, weighted: DataFrame) -> DataFrame:
    """Rows derived from :func:`weighted_chain` (line key and weight still among the columns), each copy its own row."""
    return expand_copies(weighted, LINE_KEY, has_hot_copies(load_table(spark, source, "gl_lines"), LINE_KEY))


def recognition_chain(spark: SparkSession, source: str) -> DataFrame:
    """Posted income lines walked to link, arrangement, element and Actual plan row."""
    return chain_rows(spark, source, weighted_chain(spark, source).select(*CHAIN_COLUMNS, COPIES))


def _measure_job(name: str, keys: tuple[str, ...]):
    def job(spark: SparkSession, source: str) -> DataFrame:
        return chain_rows(spark, source, weighted_chain(spark, source).select(*keys, MEASURES[name]().alias(name), COPIES))
    return job


_ROW_KEYS = ("internal_id", "line_id", "link_type", "plan_id")
_PLAN_KEYS = ("internal_id", "line_id", "plan_id")


def unlinked_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Amount of each posted income line that carries no recognition link."""
    return _measure_job("non_rev_rec_amount", _ROW_KEYS)(spark, source)


def signed_revaluation(spark: SparkSession, source: str) -> DataFrame:
    """Link amount signed by the direction of its ledger line."""
    return _measure_job("signed_link_amount", _ROW_KEYS)(spark, source)


def full_recognized_amount(spark: SparkSession, source: str) -> DataFrame:
    """Whole amount recognized on each line: revaluation, else the plan's line amount."""
    return _measure_job("full_recognized_amount", _ROW_KEYS)(spark, source)


def in_period_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Revenue recognized on time and after service start, or the revaluation amount."""
    return _measure_job("revenue_amount", _ROW_KEYS)(spark, source)


def catch_up_amount(spark: SparkSession, source: str) -> DataFrame:
    """Plan amount posted in another period than planned."""
    return _measure_job("catch_amount", _ROW_KEYS)(spark, source)


def pre_recognition_amount(spark: SparkSession, source: str) -> DataFrame:
    """Plan amount posted on time for a period before the service start."""
    return _measure_job("pre_rec_amount", _ROW_KEYS)(spark, source)


def month_days(spark: SparkSession, source: str) -> DataFrame:
    """Length of the calendar month used to prorate each line."""
    return _measure_job("number_of_days", _PLAN_KEYS)(spark, source)


def plan_mismatch_flag(spark: SparkSession, source: str) -> DataFrame:
    """Whether the plan total or start month disagrees with the element."""
    return _measure_job("plan_mismatch", _PLAN_KEYS)(spark, source)


def adjusted_mrr(spark: SparkSession, source: str) -> DataFrame:
    """Prorated monthly recurring revenue for on-time lines whose plan disagrees."""
    return _measure_job("adjusted_mrr_amount", _PLAN_KEYS)(spark, source)


def adjusted_catch_up(spark: SparkSession, source: str) -> DataFrame:
    """Prorated restatement for lines posted in another period than planned."""
    return _measure_job("adjusted_catch_up_amount", _PLAN_KEYS)(spark, source)


def term_days(spark: SparkSession, source: str) -> DataFrame:
    """Element and plan terms in days, both ends included."""
    return chain_rows(spark, source, weighted_chain(spark, source).select(
        *_PLAN_KEYS, MEASURES["element_term_in_days"]().alias("element_term_in_days"),
        MEASURES["rev_rec_term_in_days"]().alias("rev_rec_term_in_days"), COPIES))


def element_sales_amount(spark: SparkSession, source: str) -> DataFrame:
    """Each element's sales amount times its exchange rate, exact."""
    el = load_table(spark, source, "rev_elements")
    return el.select(F.col("internal_id").alias("element_id"),
                     (F.col("sales_amount") * F.col("exchange_rate")).alias("element_sales_amount"))


def recognition_invariant_check(spark: SparkSession, source: str) -> DataFrame:
    """Chain rows where full recognized differs from revenue + catch-up + pre-recognition.

    Checked on rows that are not revaluations and have a service start and a
    planned period; a NULL full amount also counts as a break.
    """
    names = ("full_recognized_amount", "revenue_amount", "catch_amount", "pre_rec_amount")
    chain = weighted_chain(spark, source).where(
        F.coalesce(F.col("link_type") != F.lit(REVALUATION), F.lit(True))
        & F.col("element_start_date").isNotNull() & F.col("planned_period_id").isNotNull())
    measured = chain.select(*_PLAN_KEYS, *[MEASURES[n]().alias(n) for n in names], COPIES)
    total = F.col("revenue_amount") + F.col("catch_amount") + F.col("pre_rec_amount")
    broken = F.col("full_recognized_amount").isNull() | ~F.coalesce(F.col("full_recognized_amount") == total,
                                                                      F.lit(False))
    return chain_rows(spark, source, measured.where(broken))


def plan_fanout_check(spark: SparkSession, source: str) -> DataFrame:
    """Ledger lines matched by more plan rows than they have distinct links."""
    chain = weighted_chain(spark, source)
    link_row = F.struct("link_type", "link_applied_to_id", "link_applied_to_line_id", "link_amount",
                        "link_fxamount", "link_date")
    grouped = chain.groupBy("internal_id", "line_id").agg(
        row_count().alias("chain_rows"),
        F.sum(F.when(F.col("plan_id").isNotNull(), F.col(COPIES)).otherwise(0)).alias("plan_matches"),
        F.countDistinct("plan_id").alias("distinct_plans"),
        F.count_distinct(F.when(F.col("link_type").isNotNull(), link_row)).alias("_links"),
        F.max(F.col("link_type").isNull().cast("int")).alias("_unlinked"))
    distinct_links = F.col("_links") + F.col("_unlinked")
    return grouped.where(F.col("plan_matches") > distinct_links).select(
        "internal_id", "line_id", "chain_rows", "plan_matches", "distinct_plans")


# ------------------------------------------------------------- DuckDB SQL
RECOGNITION_CHAIN_CTE = """
WITH l AS (SELECT DISTINCT * FROM txn_links),
chain AS (
  SELECT g.internal_id, g.line_id, g.period_id, g.period_start_date, g.period_end_date, g.amount, g.fxsubamount,
         l.link_type, l.amount AS link_amount, l.applied_to_id, a.internal_id AS arrangement_id,
         a.line_id AS arrangement_line_id, e.internal_id AS element_id, e.start_date AS element_start_date,
         e.end_date AS element_end_date, e.sales_amount, e.exchange_rate, p.internal_id AS plan_id,
         p.number AS plan_number, p.planned_period_id, p.posting_period_id, p.amount AS plan_amount,
         p.amount_line_level, p.rev_rec_start_date, p.rev_rec_end_date,
         l.applied_to_line_id, l.fxamount AS link_fxamount, l.link_date
  FROM gl_lines g
  LEFT JOIN l ON g.internal_id = l.applying_id AND g.line_id = l.applying_line_id
   AND l.link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation')
  LEFT JOIN rev_arrangements a ON a.internal_id = l.applied_to_id AND a.line_id = l.applied_to_line_id
  LEFT JOIN rev_elements e ON a.revenue_element_id = e.internal_id
  LEFT JOIN rev_plans p ON e.internal_id = p.created_from_id AND g.period_id = p.posting_period_id
   AND p.revenue_plan_type = 'Actual' AND p.journal_id = g.internal_id
  WHERE g.is_posting AND g.account_type = 'Income'),
m AS (
  SELECT *,
    CASE WHEN amount < 0 THEN -link_amount ELSE link_amount END AS signed_link_amount,
    sales_amount * exchange_rate AS s_amt,
    CASE WHEN element_start_date BETWEEN period_start_date AND period_end_date THEN element_start_date
         WHEN element_end_date BETWEEN period_start_date AND period_end_date THEN element_end_date
         ELSE period_start_date END AS anchor
  FROM chain),
mm AS (
  SELECT *,
    CAST(CASE WHEN link_type = 'Sales Order Revenue Revaluation' THEN signed_link_amount
         WHEN planned_period_id IS NOT NULL THEN amount_line_level ELSE 0 END AS DECIMAL(18,2)) AS full_recognized_amount,
    CAST(CASE WHEN link_type = 'Sales Order Revenue Revaluation' THEN signed_link_amount
         WHEN planned_period_id = posting_period_id AND element_start_date <= period_start_date THEN amount_line_level
         ELSE 0 END AS DECIMAL(18,2)) AS revenue_amount,
    CAST(CASE WHEN planned_period_id <> posting_period_id THEN amount_line_level ELSE 0 END AS DECIMAL(18,2)) AS catch_amount,
    CAST(CASE WHEN element_start_date > period_start_date AND planned_period_id = posting_period_id
         THEN amount_line_level ELSE 0 END AS DECIMAL(18,2)) AS pre_rec_amount,
    CAST(date_diff('day', element_start_date, element_end_date) + 1 AS BIGINT) AS element_term_in_days,
    CAST(date_diff('day', rev_rec_start_date, rev_rec_end_date) + 1 AS BIGINT) AS rev_rec_term_in_days,
    CAST(day(last_day(anchor)) AS BIGINT) AS number_of_days,
    (plan_amount <> s_amt) OR (date_trunc('month', element_start_date) <> date_trunc('month', rev_rec_start_date))
      AS plan_mismatch,
    CASE WHEN plan_amount <> s_amt THEN s_amt ELSE plan_amount END AS basis
  FROM m)
"""

RECOGNITION_CHAIN_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, period_id, period_start_date, period_end_date, amount, fxsubamount, link_type,
       link_amount, arrangement_id, arrangement_line_id, element_id, element_start_date, element_end_date,
       sales_amount, exchange_rate, plan_id, plan_number, planned_period_id, posting_period_id, plan_amount,
       amount_line_level, rev_rec_start_date, rev_rec_end_date
FROM chain
"""

UNLINKED_REVENUE_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id,
       CAST(CASE WHEN applied_to_id IS NULL THEN fxsubamount ELSE 0 END AS DECIMAL(18,2)) AS non_rev_rec_amount
FROM chain
"""

SIGNED_REVALUATION_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id, CAST(signed_link_amount AS DECIMAL(18,2)) AS signed_link_amount FROM m
"""

FULL_RECOGNIZED_AMOUNT_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id, full_recognized_amount FROM mm
"""

IN_PERIOD_REVENUE_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id, revenue_amount FROM mm
"""

CATCH_UP_AMOUNT_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id, catch_amount FROM mm
"""

PRE_RECOGNITION_AMOUNT_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, link_type, plan_id, pre_rec_amount FROM mm
"""

TERM_DAYS_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id, element_term_in_days, rev_rec_term_in_days FROM mm
"""

MONTH_DAYS_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id, number_of_days FROM mm
"""

PLAN_MISMATCH_FLAG_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id, plan_mismatch FROM mm
"""

ADJUSTED_MRR_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id,
  CASE WHEN plan_mismatch AND element_start_date <= period_start_date AND planned_period_id = posting_period_id
       THEN CAST(basis AS DOUBLE) / nullif(element_term_in_days, 0) * number_of_days END AS adjusted_mrr_amount
FROM mm
"""

ADJUSTED_CATCH_UP_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id,
  CASE WHEN plan_mismatch AND element_start_date <= period_start_date AND planned_period_id <> posting_period_id
       THEN CAST(basis AS DOUBLE) / nullif(element_term_in_days, 0) * number_of_days END AS adjusted_catch_up_amount
FROM mm
"""

ELEMENT_SALES_AMOUNT_SQL = """
SELECT internal_id AS element_id, CAST(sales_amount * exchange_rate AS DECIMAL(31,8)) AS element_sales_amount
FROM rev_elements
"""

RECOGNITION_INVARIANT_CHECK_SQL = RECOGNITION_CHAIN_CTE + """
SELECT internal_id, line_id, plan_id, full_recognized_amount, revenue_amount, catch_amount, pre_rec_amount
FROM mm
WHERE (link_type IS NULL OR link_type <> 'Sales Order Revenue Revaluation')
  AND element_start_date IS NOT NULL AND planned_period_id IS NOT NULL
  AND (full_recognized_amount IS NULL
       OR full_recognized_amount IS DISTINCT FROM revenue_amount + catch_amount + pre_rec_amount)
"""

PLAN_FANOUT_CHECK_SQL = RECOGNITION_CHAIN_CTE + """
, g AS (
  SELECT internal_id, line_id, COUNT(*) AS chain_rows, COUNT(plan_id) AS plan_matches,
         COUNT(DISTINCT plan_id) AS distinct_plans,
         COUNT(DISTINCT CASE WHEN link_type IS NOT NULL THEN
           (link_type, applied_to_id, applied_to_line_id, link_amount, link_fxamount, link_date) END)
         + MAX(CASE WHEN link_type IS NULL THEN 1 ELSE 0 END) AS links
  FROM chain GROUP BY 1, 2)
SELECT internal_id, line_id, chain_rows, plan_matches, distinct_plans FROM g WHERE plan_matches > links
"""
