"""Exact unique visitors of any period, from a small summary that can be added up.

A visitor who comes on several days of a period counts once: on the first of them.  That is
the day whose previous visit, by the same visitor, lies before the period.  So it is enough
to know how many visitors came on each day, by the day of their previous visit.  This
summary has at most one row per pair of days, however many visitors there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import day, is_paid
from adtrail.plans.sql_common import PAID
from adtrail.session import materialize


def returns_by_day(sessions: DataFrame) -> DataFrame:
    """Visitors per ``day`` by the ``previous`` day they came, for all and for paid visits.

    ``previous`` is NULL on a visitor's first day.  For rows with ``paid`` true, only days
    with a paid visit count, as days and as previous ones.
    """
    visits = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    kinds = F.when(is_paid("medium"), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False)))
    days = visits.select("visitor_id", day("visit_date").alias("day"),
                         F.explode(kinds).alias("paid")).distinct()
    # At most one row per calendar day and visitor, however many visits one id has.
    earlier = F.lag("day").over(Window.partitionBy("visitor_id", "paid").orderBy("day"))
    return days.withColumn("previous", earlier).groupBy("paid", "day", "previous").agg(
        F.count(F.lit(1)).alias("visitors"))


def unique_visitors_by_period(returns: DataFrame) -> DataFrame:
    """Unique and unique paid visitors from every day to every later one, from ``returns_by_day``."""
    returns = materialize(returns)
    calendar = returns.where("NOT paid").agg(F.sort_array(F.collect_set("day")).alias("days"))
    # Every start of a period up to each day, even where no visitor came for that kind.
    starts = calendar.select(F.explode("days").alias("day"), "days").select(
        "day", F.explode(F.filter("days", lambda start: start <= F.col("day"))).alias("start"))
    points = starts.select("day", "start", F.explode(F.array(F.lit(False), F.lit(True))).alias("paid"))
    # Visitors of a day who didn't come between the start and that day.
    line = points.select("paid", "day", F.col("start").alias("at"), F.lit(0).alias("kind"),
                         F.lit(0).cast("long").alias("visitors")).unionByName(
        returns.select("paid", "day", F.col("previous").alias("at"), F.lit(1).alias("kind"),
                       "visitors"))
    before = Window.partitionBy("paid", "day").orderBy(F.asc_nulls_first("at"), "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    new = line.withColumn("new", F.sum("visitors").over(before)).where("kind = 0")
    upto = Window.partitionBy("paid", "at").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = new.withColumn("reached", F.sum("new").over(upto))
    return reached.groupBy(F.col("at").alias("first_day"), F.col("day").alias("last_day")).agg(
        F.sum(F.when(~F.col("paid"), F.col("reached"))).alias("visitors"),
        F.sum(F.when(F.col("paid"), F.col("reached"))).alias("paid_visitors"))


UNIQUE_VISITORS_BY_PERIOD_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(visit_date AS DATE) AS d FROM sessions),
seen AS (SELECT visitor_id, CAST(visit_date AS DATE) AS d,
                bool_or({PAID}) AS paid FROM sessions GROUP BY ALL)
SELECT a.d AS first_day, b.d AS last_day, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT CASE WHEN paid THEN visitor_id END) AS paid_visitors
FROM days AS a JOIN days AS b ON a.d <= b.d JOIN seen AS s ON s.d BETWEEN a.d AND b.d
GROUP BY a.d, b.d"""
