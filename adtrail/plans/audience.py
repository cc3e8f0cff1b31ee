"""Which paid campaigns reach the same people.

Counting shared visitors campaign by campaign would pair all campaigns that a tracker's
fallback id reaches, nearly every one of them.  But two campaigns that share at least two
visitors also share one that isn't the widest of both, where a visitor is the wider the more
campaigns they saw.  So each campaign's widest visitor alone makes no pair: it is added to the
count of pairs that others make.  No visitor is left out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import is_paid
from adtrail.plans.sql_common import PAID
from adtrail.session import materialize

TAGS = ["source", "medium", "campaign"]
# Campaigns of one visitor that a task pairs with the visitor's others.
BLOCK = 500


def campaign_audience_overlap(sessions: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of campaigns with two or more visitors in common, and their numbers of visitors.

    Visits without a source, campaign or visitor don't count.  A visitor of many campaigns is
    paired in blocks of ``block`` campaigns, so that no task holds all of their pairs.
    """
    visits = sessions.where(is_paid("medium")).dropna(subset=["source", "campaign", "visitor_id"])
    visitor = Window.partitionBy("visitor_id")
    seen = materialize(visits.select(F.struct(*TAGS).alias("ad"), "visitor_id").distinct()
                       .withColumn("width", F.count(F.lit(1)).over(visitor)))
    audiences = seen.groupBy("ad").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.max(F.struct("width", "visitor_id"))["visitor_id"].alias("widest"))
    # ``pairing`` counts the campaigns of a visitor whose widest visitor is someone else.
    reach = seen.where("width > 1").join(audiences, "ad").select(
        "visitor_id", F.struct("ad.*", "visitors").alias("ad"), "widest",
        (F.col("visitor_id") == F.col("widest")).alias("is_widest"))
    reach = reach.withColumn("pairing", F.count_if(~F.col("is_widest")).over(visitor)).where(
        "pairing > 0").withColumn("blocks", F.ceil(F.col("pairing") / block).cast("int"))

    one = reach.where("NOT is_widest").select(
        "visitor_id", F.pmod(F.hash("ad"), "blocks").alias("block"), F.col("ad").alias("one"),
        F.col("widest").alias("one_widest"))
    other = reach.select(
        "visitor_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("ad").alias("other"), F.col("widest").alias("other_widest"), "is_widest")
    shared = one.join(other, ["visitor_id", "block"]).where("is_widest OR one < other").groupBy(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(
        (F.count(F.lit(1)) + F.max((F.col("one_widest") == F.col("other_widest")).cast("long")))
        .alias("shared_visitors")).where("shared_visitors > 1")
    return shared.select(
        *[F.col(f"{side}.{tag}").alias(f"{tag}_{side}") for side in "ab" for tag in TAGS],
        F.col("a.visitors").alias("visitors_a"), F.col("b.visitors").alias("visitors_b"),
        "shared_visitors")


CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""
WITH seen AS (SELECT DISTINCT source, medium, campaign, visitor_id FROM sessions
              WHERE {PAID} AND source IS NOT NULL AND campaign IS NOT NULL
                AND visitor_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY source, medium, campaign) AS visitors FROM seen)
SELECT a.source AS source_a, a.medium AS medium_a, a.campaign AS campaign_a,
       b.source AS source_b, b.medium AS medium_b, b.campaign AS campaign_b,
       a.visitors AS visitors_a, b.visitors AS visitors_b, count(*) AS shared_visitors
FROM sized AS a JOIN sized AS b ON a.visitor_id = b.visitor_id
 AND (a.source, a.medium, a.campaign) < (b.source, b.medium, b.campaign)
GROUP BY ALL HAVING count(*) > 1"""
