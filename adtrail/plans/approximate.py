"""Sketch-based estimates for inputs too large for exact distinct counts.

Distinct visitors use theta sketches (``theta_sketch_agg``), which merge across
map tasks and hold at most a fixed number of hashes per group.  A group with fewer
visitors than that is counted exactly; with 2^13 hashes the relative standard error
of larger ones is about 1.1%, so the 5% bound holds with a wide margin.  Percentiles use Spark's
Greenwald-Khanna ``percentile_approx`` with accuracy 10 000, a rank error of
at most 0.01% of the group, and always return an observed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.expressions import (
    day, is_paid, is_purchase, micros_between, micros_to_interval, month_start)

SKETCH_LG_HASHES = 13
PERCENTILE_ACCURACY = 10000
# A campaign is a heavy hitter of paid traffic from this share of paid visits up.
HEAVY_HITTER_SHARE = 0.01


def _distinct_estimate(c) -> F.Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LG_HASHES)), F.lit(0)) \
        .cast("double")


def approx_monthly_unique_visitors(sessions: DataFrame) -> DataFrame:
    """Estimated distinct visitors per month, overall and for paid visits, and exact visits."""
    return sessions.where(F.col("visit_date").isNotNull()).groupBy(
        month_start("visit_date").alias("visit_month")).agg(
        _distinct_estimate(F.col("visitor_id")).alias("visitors"),
        _distinct_estimate(F.when(is_paid("medium"), F.col("visitor_id"))).alias("paid_visitors"),
        F.count("visitor_id").alias("visits"))


def approx_daily_unique_visitors_by_source(sessions: DataFrame) -> DataFrame:
    """Estimated distinct visitors and exact visits per day and raw source tag."""
    return sessions.where(F.col("visit_date").isNotNull()).groupBy(
        day("visit_date").alias("visit_day"), "source").agg(
        _distinct_estimate(F.col("visitor_id")).alias("visitors"),
        F.count("visitor_id").alias("visits"))


def approx_time_to_purchase_p90(attr: DataFrame) -> DataFrame:
    """Approximate p90 of credited click-to-purchase time, with the exact purchase count."""
    d = attr.where(is_purchase()).select(micros_between("visit_date", "created_at").alias("d"))
    return d.agg(F.percentile_approx("d", 0.9, PERCENTILE_ACCURACY).alias("p"),
                 F.count("d").alias("purchases")).select(
        micros_to_interval("p").alias("percentile_approx"), "purchases")


def approx_purchase_amount_quantiles(attr: DataFrame) -> DataFrame:
    """Per credited source: exact purchases and revenue, approximate p50 and p90 amount."""
    sales = attr.where(is_purchase() & F.col("amount").isNotNull())
    return sales.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"),
        F.percentile_approx("amount", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q")).select(
        "utm_source", "purchases", "revenue", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"))


def approx_top_campaigns_by_visits(sessions: DataFrame) -> DataFrame:
    """Campaigns holding at least 1% of paid visits, with their visit counts.

    Counting per campaign is a partial aggregate whose shuffle carries one row
    per campaign and map task, cheaper in Spark than a count-min sketch and
    exact, so the estimates carry no error at all.  The total is a scalar
    subquery, not a join.
    """
    paid = sessions.where(is_paid("medium") & F.col("campaign").isNotNull())
    counts = paid.groupBy("campaign").agg(F.count(F.lit(1)).alias("est_visits"))
    total = paid.agg(F.count(F.lit(1)))
    return counts.where(F.col("est_visits") >= F.lit(HEAVY_HITTER_SHARE) * total.scalar())
