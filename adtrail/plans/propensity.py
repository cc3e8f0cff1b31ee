"""Purchase propensity: a score in [0, 1] for every lead, learned from closed leads.

Training uses closed leads (won or lost status) created before a cut-off
date, labelled by the purchase test.  Features describe only the lead's
visitor in the visit log and the lead's own creation time -- never the lead's
status, closing reason or amount:

* time from the visitor's latest visit at or before the lead (as-of lookup);
* time from the visitor's first visit to the lead;
* visits at or before and after the lead (range counts);
* the medium of the latest earlier visit (paid, organic, none) and whether the
  visitor is known at all.

Every feature comes from partial aggregates, the as-of lookup or range sums,
so a visitor with a huge history never lands in one task.  Only visits of
visitors with a lead are read past the first semi-join, and the visits, the
leads and the feature table are each checkpointed once, because the scaler,
the model fit and the scoring pass all read them.  The model is
Spark MLlib's logistic regression on standardised features, trained and
applied in parallel.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.expressions import is_organic, is_paid, is_purchase, micros_between
from adtrail.operators.asof import asof_latest
from adtrail.operators.range_sums import range_sums
from adtrail.plans.analysis import distinct_leads
from adtrail.session import materialize

CLOSED_STATUSES = (142, 143)
TRAINING_CUTOFF = "2023-08-01"
FEATURES = ["log_since_last", "no_earlier_visit", "log_since_first", "log_visits_before",
            "log_visits_after", "last_paid", "last_organic", "unknown_visitor"]
HOUR = 3_600_000_000.0


def lead_features(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per lead_id with the label inputs and the model features."""
    lead = materialize(distinct_leads(leads))
    lead_visitors = lead.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    visits = materialize(
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", "visit_date", "medium")
        .join(lead_visitors, "visitor_id", "left_semi"))
    last = asof_latest(lead, visits, key="visitor_id", left_id="lead_id",
                       left_time="created_at", right_time="visit_date", tie_order=[],
                       payload=["medium"]).withColumnRenamed("lead_id", "_lid")
    first = visits.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    counted = range_sums(lead, visits, "visitor_id", "created_at", "visit_date", None,
                         after=False, out="_before")
    counted = range_sums(counted, visits, "visitor_id", "created_at", "visit_date", None,
                         after=True, out="_at_or_after")
    at_instant = visits.groupBy("visitor_id", F.col("visit_date").alias("created_at")).agg(
        F.count(F.lit(1)).cast("double").alias("_same"))
    rows = (counted.join(at_instant, ["visitor_id", "created_at"], "left")
            .join(first, "visitor_id", "left")
            .join(last, counted["lead_id"].eqNullSafe(last["_lid"]), "left"))

    def log_hours(start):
        return F.log1p(F.greatest(micros_between(start, "created_at") / F.lit(HOUR), F.lit(0.0)))

    after = F.col("_at_or_after") - F.coalesce("_same", F.lit(0.0))
    return rows.select(
        "lead_id", "created_at", "closing_reason", "status_id",
        F.coalesce(log_hours("matched_time"), F.lit(10.0)).alias("log_since_last"),
        F.col("matched_time").isNull().cast("double").alias("no_earlier_visit"),
        F.coalesce(log_hours("_first"), F.lit(0.0)).alias("log_since_first"),
        F.log1p("_before").alias("log_visits_before"),
        F.log1p(after).alias("log_visits_after"),
        F.coalesce(is_paid(F.col("medium")), F.lit(False)).cast("double").alias("last_paid"),
        F.coalesce(is_organic(F.col("medium")), F.lit(False)).cast("double").alias("last_organic"),
        F.col("_first").isNull().cast("double").alias("unknown_visitor"))


def training_rows(features: DataFrame, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Closed leads created before ``cutoff`` with their purchase label."""
    return features.where(F.col("status_id").isin(*CLOSED_STATUSES)
                          & (F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))) \
        .withColumn("label", is_purchase().cast("double"))


def lead_purchase_propensity(sessions: DataFrame, leads: DataFrame,
                             cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """Score every distinct lead: the model's probability that it becomes a purchase."""
    features = materialize(lead_features(sessions, leads))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100, probabilityCol="_p"),
    ])
    model = pipeline.fit(training_rows(features, cutoff))
    return model.transform(features).select(
        "lead_id", vector_to_array("_p")[1].alias("score"))
