"""Revenue recognition measures of a traced ledger line.

Each function reads the role-named columns of the traced frame
(:mod:`recurra.operators.lineage`) and returns a column; ``with_*`` wrappers
add it to the frame.  A condition that is NULL takes the "else" branch, and
with a NULL operand neither member of a pair (on time / off period, started /
not started) holds.

Shorthand: *line* is the plan's ``amount_line_level``; *reval* is a
revaluation link; *on time* is planned period = posting period; *started* is
element start <= ledger period start.

Money stays decimal through products and equality tests.  Proration casts the
basis to double, divides by the term, then multiplies by the month length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import days_in_month, inclusive_days, month_start
from recurra.operators.lineage import REVALUATION

# Contract statuses that count as rejected at renewal.
REJECTED_STATUSES = ("Renewal Rejected", "Canceled")

MONEY = "decimal(18,2)"


def _c(name: str) -> Column:
    return F.col(name)


def is_revaluation() -> Column:
    return _c("link_type") == F.lit(REVALUATION)


def on_time() -> Column:
    return _c("planned_period_id") == _c("posting_period_id")


def off_period() -> Column:
    return _c("planned_period_id") != _c("posting_period_id")


def started() -> Column:
    return _c("element_start_date") <= _c("period_start_date")


def not_started() -> Column:
    return _c("element_start_date") > _c("period_start_date")


def unlinked_amount() -> Column:
    """``non_rev_rec_amount``: the line's subsidiary amount when no link matched, else 0."""
    return F.when(_c("link_applied_to_id").isNull(), _c("fxsubamount")).otherwise(F.lit(0)).cast(MONEY)


def signed_link_amount() -> Column:
    """Signed link amount: the link amount, negated when the ledger amount is below 0 (0 and NULL keep the sign)."""
    return F.when(_c("amount") < 0, -_c("link_amount")).otherwise(_c("link_amount")).cast(MONEY)


def full_recognized_amount() -> Column:
    """``full_recognized_amount``: revaluation amount; else the line amount when a plan row matched; else 0."""
    return (F.when(is_revaluation(), signed_link_amount())
            .when(_c("planned_period_id").isNotNull(), _c("amount_line_level"))
            .otherwise(F.lit(0)).cast(MONEY))


def in_period_revenue() -> Column:
    """``revenue_amount``: revaluation amount; else the line amount when on time and started; else 0."""
    return (F.when(is_revaluation(), signed_link_amount())
            .when(on_time() & started(), _c("amount_line_level"))
            .otherwise(F.lit(0)).cast(MONEY))


def catch_up_amount() -> Column:
    """``catch_amount``: the line amount when posted in another period than planned."""
    return F.when(off_period(), _c("amount_line_level")).otherwise(F.lit(0)).cast(MONEY)


def pre_recognition_amount() -> Column:
    """``pre_rec_amount``: the line amount when on time but before the service start."""
    return F.when(not_started() & on_time(), _c("amount_line_level")).otherwise(F.lit(0)).cast(MONEY)


def element_sales_amount() -> Column:
    """``element_sales_amount``: sales amount times exchange rate, exact (decimal(31,8))."""
    return _c("sales_amount") * _c("exchange_rate")


def element_term_days() -> Column:
    """``element_term_in_days``: element service term in days, both ends included."""
    return inclusive_days(_c("element_start_date"), _c("element_end_date"))


def plan_term_days() -> Column:
    return inclusive_days(_c("rev_rec_start_date"), _c("rev_rec_end_date"))


def proration_month_days() -> Column:
    """``number_of_days``: length of the month of the service start if it lies in the
    ledger period, else of the service end if that does, else of the period start."""
    start, end = _c("element_start_date"), _c("element_end_date")
    p0, p1 = _c("period_start_date"), _c("period_end_date")
    anchor = F.when(start.between(p0, p1), start).when(end.between(p0, p1), end).otherwise(p0)
    return days_in_month(anchor)


def plan_amount_differs() -> Column:
    return _c("plan_amount") != _c("element_sales_amount")


def plan_mismatch() -> Column:
    """``plan_mismatch``: plan total differs from converted sales, or plan and element start in other months."""
    return plan_amount_differs() | (month_start(_c("element_start_date")) != month_start(_c("rev_rec_start_date")))


def element_values(df: DataFrame) -> DataFrame:
    """Add the per-element inputs of the measures (converted sales, term days).

    Applied at element or arrangement grain, before the ledger joins, so each
    element is computed once rather than once per ledger line.
    """
    return df.withColumns({"element_sales_amount": element_sales_amount(),
                           "element_term_in_days": element_term_days()})


def with_measure_inputs(df: DataFrame) -> DataFrame:
    """Add the shared inputs every measure reads, each computed once per row.

    Expects :func:`element_values` columns (adds them when missing).
    """
    if "element_sales_amount" not in df.columns:
        df = element_values(df)
    return df.withColumns({"number_of_days": proration_month_days(), "plan_mismatch": plan_mismatch(),
                           "rev_rec_term_in_days": plan_term_days(),
                           "_basis": F.when(plan_amount_differs(), _c("element_sales_amount"))
                           .otherwise(_c("plan_amount")).cast("double")})


def _prorated(gate: Column) -> Column:
    value = _c("_basis") / F.nullif(_c("element_term_in_days"), F.lit(0)) * _c("number_of_days")
    return F.when(_c("plan_mismatch") & started() & gate, value)


def adjusted_mrr_amount() -> Column:
    """``adjusted_mrr_amount``: prorated restatement of on-time lines whose plan disagrees with the element; else NULL."""
    return _prorated(on_time())


def adjusted_catch_up_amount() -> Column:
    """``adjusted_catch_up_amount``: as the adjusted MRR, for lines posted in another period than planned."""
    return _prorated(off_period())


def partner(customer_id: str, customer_name: str, end_user_id: str) -> tuple[Column, Column]:
    """Channel partner: the billed customer's id and name when it differs from the end user, else NULL."""
    differs = _c(customer_id) != _c(end_user_id)
    return F.when(differs, _c(customer_id)), F.when(differs, _c(customer_name))


def contract_rejected(status: str = "contract_status",
                      statuses: Sequence[str] = REJECTED_STATUSES) -> Column:
    """``is_contract_rejected``: the contract's status is a rejection; false (never NULL) without a contract."""
    return F.coalesce(_c(status).isin(*statuses), F.lit(False))


# Measures by output name.  Those read from precomputed inputs need
# :func:`with_measure_inputs` applied to the frame first.
MEASURES = {
    "non_rev_rec_amount": unlinked_amount,
    "signed_link_amount": signed_link_amount,
    "full_recognized_amount": full_recognized_amount,
    "revenue_amount": in_period_revenue,
    "catch_amount": catch_up_amount,
    "pre_rec_amount": pre_recognition_amount,
    "element_sales_amount": lambda: _c("element_sales_amount"),
    "element_term_in_days": lambda: _c("element_term_in_days"),
    "rev_rec_term_in_days": lambda: _c("rev_rec_term_in_days"),
    "number_of_days": lambda: _c("number_of_days"),
    "plan_mismatch": lambda: _c("plan_mismatch"),
    "adjusted_mrr_amount": adjusted_mrr_amount,
    "adjusted_catch_up_amount": adjusted_catch_up_amount,
}


def with_measures(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named measures to a traced frame."""
    df = with_measure_inputs(df)
    return df.withColumns({n: MEASURES[n]() for n in names})


def with_unlinked_revenue(df: DataFrame) -> DataFrame:
    return with_measures(df, ["non_rev_rec_amount"])


def with_signed_revaluation(df: DataFrame) -> DataFrame:
    return with_measures(df, ["signed_link_amount"])


def with_full_recognized(df: DataFrame) -> DataFrame:
    return with_measures(df, ["full_recognized_amount"])


def with_in_period_revenue(df: DataFrame) -> DataFrame:
    return with_measures(df, ["revenue_amount"])


def with_catch_up(df: DataFrame) -> DataFrame:
    return with_measures(df, ["catch_amount"])


def with_pre_recognition(df: DataFrame) -> DataFrame:
    return with_measures(df, ["pre_rec_amount"])


def with_element_sales(df: DataFrame) -> DataFrame:
    return with_measures(df, ["element_sales_amount"])


def with_term_days(df: DataFrame) -> DataFrame:
    return with_measures(df, ["element_term_in_days", "rev_rec_term_in_days"])


def with_month_days(df: DataFrame) -> DataFrame:
    return with_measures(df, ["number_of_days"])


def flag_plan_mismatch(df: DataFrame) -> DataFrame:
    return with_measures(df, ["plan_mismatch"])


def with_adjusted_mrr(df: DataFrame) -> DataFrame:
    return with_measures(df, ["adjusted_mrr_amount"])


def with_adjusted_catch_up(df: DataFrame) -> DataFrame:
    return with_measures(df, ["adjusted_catch_up_amount"])


def with_channel_partner(df: DataFrame, customer_id: str = "customer_id", customer_name: str = "customer_name",
                         end_user_id: str = "end_user_id") -> DataFrame:
    pid, pname = partner(customer_id, customer_name, end_user_id)
    return df.withColumns({"partner_id": pid, "partner": pname})


def flag_rejected_contract(df: DataFrame) -> DataFrame:
    return df.withColumn("is_contract_rejected", contract_rejected())
