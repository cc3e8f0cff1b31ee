"""Visit and visitor statistics straight from the visit log.

A tracker fallback id can hold a tenth of all visits, so per-visitor figures
are partial aggregates (each map task reduces a visitor to one row before the
shuffle) and nothing is ever gathered per visitor with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import channel, day, is_paid
from adtrail.operators.ranking import Order, pick_first
from adtrail.plans.sql_common import PAID


def daily_unique_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors and visits per calendar day and channel."""
    return sessions.where(F.col("visit_date").isNotNull()).groupBy(
        day("visit_date").alias("visit_day"), channel("medium").alias("channel")).agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count("visitor_id").alias("visits"))


def visits_by_source_medium(sessions: DataFrame) -> DataFrame:
    """Visits, distinct visitors, campaigns and first/last visit per raw (source, medium)."""
    return sessions.groupBy("source", "medium").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("campaign").alias("campaigns"),
        F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"))


def new_vs_returning_visits(sessions: DataFrame) -> DataFrame:
    """Per day: visits at a visitor's first-ever instant versus returning visits.

    Each visitor's first instant and the number of visits at it come from one
    partial aggregate, so no visit is joined back to its visitor.
    """
    known = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    per_instant = known.groupBy("visitor_id", "visit_date").agg(F.count(F.lit(1)).alias("n"))
    first = pick_first(per_instant, ["visitor_id"], [Order.asc("visit_date")], ["visit_date", "n"])
    new = first.groupBy(day("visit_date").alias("visit_day")).agg(
        F.sum("n").alias("new_visits"), F.count(F.lit(1)).alias("new_visitors"))
    total = known.groupBy(day("visit_date").alias("visit_day")).agg(
        F.count(F.lit(1)).alias("visits"))
    zero = F.lit(0).cast("long")
    return total.join(new, "visit_day", "left").select(
        "visit_day", F.coalesce("new_visits", zero).alias("new_visits"),
        (F.col("visits") - F.coalesce("new_visits", zero)).alias("returning_visits"),
        F.coalesce("new_visitors", zero).alias("new_visitors"))


def visits_per_visitor_distribution(sessions: DataFrame) -> DataFrame:
    """How many visitors made exactly k visits, for every k that occurs."""
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("k"))
    return per_visitor.groupBy("k").agg(F.count(F.lit(1)).alias("visitors")).select(
        "k", "visitors", (F.col("k") * F.col("visitors")).alias("visits"))


def top_visitors_by_visits(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitor ids with the most visits, with paid visits and active days."""
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
        F.count_distinct(day("visit_date")).alias("active_days"))
    order = [F.desc("visits"), F.asc("visitor_id")]
    top = per_visitor.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "visitor_id", "visits", "paid_visits", "active_days")


DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT CAST(visit_date AS DATE) AS visit_day,
       CASE WHEN {PAID} THEN 'paid_channel' ELSE 'organic' END AS channel,
       count(DISTINCT visitor_id) AS visitors, count(visitor_id) AS visits
FROM sessions WHERE visit_date IS NOT NULL GROUP BY 1, 2"""
VISITS_BY_SOURCE_MEDIUM_SQL = """
SELECT source, medium, count(*) AS visits, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT campaign) AS campaigns, min(visit_date) AS first_visit,
       max(visit_date) AS last_visit
FROM sessions GROUP BY 1, 2"""
NEW_VS_RETURNING_VISITS_SQL = """
WITH k AS (SELECT visitor_id, visit_date,
                  min(visit_date) OVER (PARTITION BY visitor_id) AS first_visit
           FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL)
SELECT CAST(visit_date AS DATE) AS visit_day,
       count(*) FILTER (WHERE visit_date = first_visit) AS new_visits,
       count(*) FILTER (WHERE visit_date > first_visit) AS returning_visits,
       count(DISTINCT visitor_id) FILTER (WHERE visit_date = first_visit) AS new_visitors
FROM k GROUP BY 1"""
VISITS_PER_VISITOR_DISTRIBUTION_SQL = """
WITH v AS (SELECT visitor_id, count(*) AS k FROM sessions
           WHERE visitor_id IS NOT NULL GROUP BY 1)
SELECT k, count(*) AS visitors, k * count(*) AS visits FROM v GROUP BY k"""
TOP_VISITORS_BY_VISITS_SQL = f"""
WITH v AS (SELECT visitor_id, count(*) AS visits,
                  count(*) FILTER (WHERE {PAID}) AS paid_visits,
                  count(DISTINCT CAST(visit_date AS DATE)) AS active_days
           FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitor_id) AS INTEGER) AS rank, *
FROM v QUALIFY rank <= 20"""
