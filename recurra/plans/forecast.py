"""Recurring revenue forecast and contract renewal risk.

Forecast.  Revenue recognized in a coming month is what the unposted Actual
recognition schedule holds for that month, filled up to the subsidiary's
average of the last three months where the schedule holds less: contracts
that run out are taken to renew.

Renewal risk.  A logistic regression learns from contracts whose outcome is
known, and scores every open one.  A contract may be canceled on any day of its
term, and that day is not exported, so features hold only what was known before
the month in which the contract began: the customer's revenue and the fate of
contracts that had run out by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.operators.copies import weighted_sum
from recurra.operators.joins import BROADCAST_ROW_LIMIT, HOT_KEY_BUCKETS, left_lookup
from recurra.operators.lineage import ACTUAL_PLAN
from recurra.plans.ledger import weighted_lines
from recurra.sources.tables import load_table

HORIZON_MONTHS = 12
RUN_RATE_MONTHS = 3
MONEY_SUM = "decimal(28,2)"

# Contract statuses whose renewal outcome is known, and those to be scored.
REJECTED = ("Renewal Rejected", "Canceled")
RETAINED = ("Renewed",)
OPEN = ("Active", "Pending Renewal")


def _element_subsidiary(spark: SparkSession, source: str) -> DataFrame:
    """The reporting subsidiary of each element: its billed customer's primary subsidiary."""
    arr, customers = load_table(spark, source, "rev_arrangements"), load_table(spark, source, "customer_accounts")
    succ = customers.where(F.col("old_subsidiary_customer_id").isNotNull()).groupBy(
        F.col("old_subsidiary_customer_id").alias("s_old")).agg(F.min("internal_id").alias("s_id"))
    a = arr.select(F.col("revenue_element_id").alias("element_id"), F.col("customer_id").alias("a_customer"),
                   "internal_id", "line_id")
    a = left_lookup(a, succ, [("a_customer", "s_old")], broadcast_rows=BROADCAST_ROW_LIMIT,
                    hot_key_buckets=HOT_KEY_BUCKETS, row_hash=("internal_id", "line_id"))
    a = a.withColumn("billed", F.coalesce("s_id", "a_customer"))
    cust = customers.select(F.col("internal_id").alias("c_id"), F.col("primary_subsidiary_id").alias("c_sub"))
    a = left_lookup(a, cust, [("billed", "c_id")], broadcast_rows=BROADCAST_ROW_LIMIT,
                    hot_key_buckets=HOT_KEY_BUCKETS, row_hash=("internal_id", "line_id"))
    return a.groupBy("element_id").agg(F.min("c_sub").alias("subsidiary_id"))


def recurring_revenue_forecast(spark: SparkSession, source: str, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Per subsidiary and coming month: scheduled, run-rate and forecast recurring revenue."""
    lines = weighted_lines(load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines"))
    history = lines.groupBy("subsidiary_id", "period_start_date").agg(
        weighted_sum("fxsubamount", MONEY_SUM).alias("posted"))
    # The last closed month is one scalar; as a literal it also prunes the scans below.
    last_month = history.agg(F.max("period_start_date")).first()[0]
    if last_month is None:
        last_month = dt.date.today().replace(day=1)
    hist = history.withColumn("last_month", F.lit(last_month))
    recent = hist.where(F.col("period_start_date") > F.add_months("last_month", -RUN_RATE_MONTHS))
    run_rate = recent.groupBy("subsidiary_id", "last_month").agg(
        (F.sum("posted") / F.lit(RUN_RATE_MONTHS)).cast(MONEY_SUM).alias("run_rate_amount"))

    plans, periods = load_table(spark, source, "rev_plans"), load_table(spark, source, "fiscal_periods")
    pending = plans.where((F.col("revenue_plan_type") == ACTUAL_PLAN) & F.col("posting_period_id").isNull())
    cal = periods.select(F.col("internal_id").alias("p_id"), F.col("period_start_date").alias("p_start"))
    pending = left_lookup(pending.select("created_from_id", "planned_period_id", "amount_line_level"), cal,
                          [("planned_period_id", "p_id")], how="inner", broadcast_rows=BROADCAST_ROW_LIMIT)
    pending = left_lookup(pending, _element_subsidiary(spark, source), [("created_from_id", "element_id")],
                          row_hash=("created_from_id", "planned_period_id"))
    scheduled = pending.groupBy("subsidiary_id", F.col("p_start").alias("period_start_date")).agg(
        F.sum("amount_line_level").cast(MONEY_SUM).alias("scheduled_amount"))

    first_month, last_forecast = F.add_months(F.lit(last_month), 1), F.add_months(F.lit(last_month), horizon)
    # Every subsidiary with recent posted revenue or scheduled revenue in the horizon gets every month.
    subsidiaries = run_rate.select("subsidiary_id").unionByName(
        scheduled.where(F.col("period_start_date").between(first_month, last_forecast)).select("subsidiary_id")
    ).distinct()
    months = subsidiaries.select("subsidiary_id", F.explode(F.sequence(
        first_month, last_forecast, F.expr("INTERVAL 1 MONTH"))).alias("period_start_date"))
    # Revenue without a subsidiary is a group of its own, so NULLs match.
    rate = run_rate.select(F.col("subsidiary_id").alias("_rate_of"), "run_rate_amount")
    due = scheduled.select(F.col("subsidiary_id").alias("_due_to"), F.col("period_start_date").alias("_due_in"), "scheduled_amount")
    grid = (months.join(rate, F.col("subsidiary_id").eqNullSafe(F.col("_rate_of")), "left")
            .join(due, F.col("subsidiary_id").eqNullSafe(F.col("_due_to")) & (F.col("period_start_date") == F.col("_due_in")), "left")
            .withColumns({"scheduled_amount": F.coalesce("scheduled_amount", F.lit(0).cast(MONEY_SUM)),
                          "run_rate_amount": F.coalesce("run_rate_amount", F.lit(0).cast(MONEY_SUM))}))
    # Contracts that expire are taken to renew: what a month's schedule lacks to the run rate is filled up.
    gap = F.greatest(F.col("run_rate_amount") - F.col("scheduled_amount"), F.lit(0).cast(MONEY_SUM))
    return grid.select("subsidiary_id", "period_start_date", "scheduled_amount", "run_rate_amount",
                       (F.col("scheduled_amount") + gap).cast(MONEY_SUM).alias("forecast_amount"))


FEATURES = ("term_days", "active_months", "total_revenue", "avg_monthly_revenue", "credit_share", "recent_trend",
            "months_since_last_line", "prior_contracts", "prior_lost", "prior_renewed")


def customer_history(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """What was known of a customer before each month in which one of its contracts began or ended, or revenue was posted.

    Revenue and contracts are first summed per customer and month, so a
    customer costs a row a month, however many lines or contracts it has.
    """
    month_of = lambda date: (F.year(date) * 12 + F.month(date)).alias("month")
    posted = lines.groupBy(F.col("entity_id").alias("customer"), month_of("period_start_date")).agg(
        weighted_sum("amount", "double").alias("revenue"),
        weighted_sum(F.greatest(-F.col("amount"), F.lit(0)), "double").alias("credit"),
        weighted_sum(F.abs("amount"), "double").alias("gross"))
    begun = contracts.groupBy(F.col("customer_id").alias("customer"), month_of("start_date")).agg(F.count(F.lit(1)).alias("begun"))
    ended = contracts.groupBy(F.col("customer_id").alias("customer"), month_of("end_date")).agg(
        F.count(F.when(F.col("status").isin(*REJECTED), 1)).alias("lost"), F.count(F.when(F.col("status").isin(*RETAINED), 1)).alias("renewed"))
    events = posted.unionByName(begun, allowMissingColumns=True).unionByName(ended, allowMissingColumns=True)
    monthly = events.where(F.col("customer").isNotNull() & F.col("month").isNotNull()).groupBy("customer", "month").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "credit", "gross", "begun", "lost", "renewed")])
    own = Window.partitionBy("customer").orderBy("month")
    before = own.rangeBetween(Window.unboundedPreceding, -1)
    revenue_in = lambda first, last: F.coalesce(F.sum("revenue").over(own.rangeBetween(first, last)), F.lit(0.0))
    return monthly.select(
        "customer", "month", F.count("revenue").over(before).alias("active_months"), F.sum("revenue").over(before).alias("total_revenue"),
        F.avg("revenue").over(before).alias("avg_monthly_revenue"),
        (F.sum("credit").over(before) / F.nullif(F.sum("gross").over(before), F.lit(0.0))).alias("credit_share"),
        (revenue_in(-3, -1) - revenue_in(-6, -4)).alias("recent_trend"),
        (F.col("month") - F.max(F.when(F.col("revenue").isNotNull(), F.col("month"))).over(before)).alias("months_since_last_line"),
        F.sum("begun").over(before).alias("prior_contracts"), F.sum("lost").over(before).alias("prior_lost"),
        F.sum("renewed").over(before).alias("prior_renewed"))


def contract_features(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per contract: outcome label (NULL when unknown) and numeric features, 0 where nothing was known.

    ``lines`` are ledger lines with weights, as :func:`recurra.plans.ledger.weighted_lines` gives them.
    """
    label = F.when(F.col("status").isin(*REJECTED), F.lit(1.0)).when(F.col("status").isin(*RETAINED), F.lit(0.0))
    asked = contracts.select(F.col("internal_id").alias("contract_id"), "contract_number", "customer_id", "status", label.alias("label"),
                             F.datediff("end_date", "start_date").alias("term_days"),
                             (F.year("start_date") * 12 + F.month("start_date")).alias("start_month"))
    # Not salted: a customer's contracts are spread over their months, and the history has more rows than there are contracts.
    known = left_lookup(asked, customer_history(contracts, lines), [("customer_id", "customer"), ("start_month", "month")],
                        row_hash=("contract_id",))
    return known.select("contract_id", "contract_number", "customer_id", "status", "label",
                        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def risk_model() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25, tol=1e-5),
    ])


def renewal_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    """Probability of rejection or cancellation for every open contract."""
    # One row per contract: persisted so the scaler and every optimizer pass reuse it.
    lines = weighted_lines(load_table(spark, source, "gl_lines"), load_table(spark, source, "book_lines"))
    feats = contract_features(load_table(spark, source, "sub_contracts"), lines).persist(StorageLevel.MEMORY_AND_DISK)
    model = risk_model().fit(feats.where(F.col("label").isNotNull()))
    scored = model.transform(feats.where(F.col("status").isin(*OPEN)))
    return scored.select("contract_id", "contract_number", "customer_id", "status",
                         vector_to_array("probability")[1].alias("risk_score"))

