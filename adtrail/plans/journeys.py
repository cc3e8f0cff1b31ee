"""How visitors move through the site: landing pages, return visits and channel paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import is_organic, is_paid, is_purchase
from adtrail.operators.asof import asof_latest
from adtrail.operators.joins import drop_unlisted, join_null_safe
from adtrail.operators.ranking import Order
from adtrail.plans.attribution import one_row_per_lead
from adtrail.plans.sql_common import PAID, PURCHASE
from adtrail.session import materialize

PATH_PART = 100


def landing_page_performance(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Traffic and sales per landing page, query string and fragment cut off.

    A lead is credited to its visitor's latest visit at or before it, paid or not.
    """
    visits = sessions.select("visitor_id", "visit_date", F.regexp_extract(
        "landing_page", "^[^?#]*", 0).alias("page"))
    traffic = visits.groupBy("page").agg(F.count(F.lit(1)).alias("visits"),
                                         F.count_distinct("visitor_id").alias("visitors"))
    lead = materialize(one_row_per_lead(leads.where(F.col("lead_id").isNotNull())))
    candidates = drop_unlisted(visits, lead, "visitor_id")
    landed = asof_latest(lead, candidates, key="visitor_id", left_id="lead_id",
                         left_time="created_at", right_time="visit_date",
                         tie_order=[Order.asc("page")], payload=["page"])
    sales = lead.join(landed.where(F.col("matched_time").isNotNull()), "lead_id").groupBy(
        "page").agg(F.count(F.lit(1)).alias("leads"),
                    F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
                    F.sum(F.when(is_purchase(), F.col("amount"))).alias("revenue"))
    zero = F.lit(0).cast("long")
    return join_null_safe(traffic, sales, ["page"], "left").select(
        "page", "visits", "visitors",
        *[F.coalesce(c, zero).alias(c) for c in ("leads", "purchases", "revenue")])


def weekly_visitor_retention(sessions: DataFrame) -> DataFrame:
    """Share of each first-visit week's visitors who visit again in each later week.

    A visitor is reduced to the set of their weeks, which the calendar bounds.
    """
    week = F.date_trunc("week", "visit_date").cast("date")
    weeks = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()) \
        .groupBy("visitor_id").agg(F.collect_set(week).alias("weeks"))
    cells = weeks.select(F.array_min("weeks").alias("cohort_week"),
                         F.explode("weeks").alias("week")).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("visitors"))
    # One row per pair of weeks is left; a cohort is complete in its first week.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("visitors"))).over(
        Window.partitionBy("cohort_week"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "visitors", "cohort_size", (F.col("visitors") / F.col("cohort_size")).alias("retention"))


def visitor_channel_paths_by_day(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each visitor's channels per day in order, in arrays of at most 100 touches.

    Equal touches are counted first and placed within their minute; minutes are then placed
    within the day by their totals.  So a tracker id with a tenth of all visits is spread
    over many tasks, and a touch finds its array by its place alone.
    """
    tags = ["visit_date", "source", "medium", "campaign"]
    minute = ["visitor_id", "visit_day", "_minute"]
    touches = sessions.groupBy("visitor_id", *tags).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "visit_day", F.col("visit_date").cast("date")).withColumn(
        "_minute", F.date_trunc("minute", "visit_date"))
    in_order = Window.partitionBy(*minute).orderBy(*[F.asc_nulls_last(c) for c in tags])
    touches = touches.withColumn("_end", F.sum("_n").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = touches.groupBy(*minute).agg(F.sum("_n").alias("_total"))
    earlier = Window.partitionBy("visitor_id", "visit_day").orderBy("_minute").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*minute, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(
        "_before"))
    label = (F.when(is_paid(), F.col("source")).when(is_organic(), F.lit("organic"))
             .otherwise(F.lit("none")))
    # A run of equal touches covers the places from _first to _last, maybe of several parts.
    placed = join_null_safe(touches, offsets, minute).select(
        "visitor_id", "visit_day", label.alias("_label"),
        (F.col("_before") + F.col("_end") - F.col("_n")).alias("_first"),
        (F.col("_before") + F.col("_end") - 1).alias("_last"))
    part = F.explode(F.sequence(F.floor(F.col("_first") / PATH_PART),
                                F.floor(F.col("_last") / PATH_PART)))
    pieces = placed.withColumn("_part", part).withColumn(
        "_from", F.greatest("_first", F.col("_part") * PATH_PART)).withColumn(
        "_length", F.least("_last", F.col("_part") * PATH_PART + PATH_PART - 1)
        - F.col("_from") + 1)
    paths = pieces.groupBy("visitor_id", "visit_day", "_part").agg(
        F.array_sort(F.collect_list(F.struct("_from", "_length", "_label"))).alias("_runs"),
        F.sum("_length").alias("visits"))
    runs = F.transform("_runs", lambda r: F.array_repeat(r["_label"], r["_length"].cast("int")))
    buyers = leads.where(is_purchase()).select("visitor_id").distinct().withColumn(
        "_bought", F.lit(True))
    return paths.join(buyers, "visitor_id", "left").select(
        "visitor_id", "visit_day", (F.col("_part") + 1).cast("int").alias("part"),
        F.flatten(runs).alias("path"), "visits",
        F.coalesce("_bought", F.lit(False)).alias("has_purchase"))


def purchase_channel_paths(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Purchases and revenue by the channels that led to them, in order of their latest touch.

    A path names each channel once; the last one closed the sale.  For each purchase and
    channel, the latest visit up to the purchase is looked up, so neither a visitor's visits
    nor their pairs with purchases are ever gathered.
    """
    none = F.lit("none")
    name = F.when(F.col("medium").isNull(), none).when(is_organic("medium"), F.lit("organic")) \
        .otherwise(F.coalesce("source", none))
    buys = materialize(one_row_per_lead(leads.where(F.col("lead_id").isNotNull() & is_purchase())))
    touches = sessions.join(buys.select("visitor_id").distinct(), "visitor_id", "left_semi").select(
        F.to_json(F.struct("visitor_id", name.alias("channel"))).alias("line"), "visitor_id",
        "visit_date", name.alias("channel"))
    touches = materialize(touches.distinct())
    lines = touches.select("visitor_id", "line", "channel").distinct()
    wanted = buys.select("visitor_id", "lead_id", "amount", "created_at").join(
        lines, "visitor_id").withColumn("wanted", F.struct("lead_id", "amount", "channel"))
    latest = asof_latest(wanted, touches, key="line", left_id="wanted", left_time="created_at",
                         right_time="visit_date", tie_order=[Order.asc("channel")], payload=["channel"])
    paths = latest.where(F.col("matched_time").isNotNull()).groupBy(
        "wanted.lead_id", "wanted.amount").agg(F.array_sort(F.collect_list(
            F.struct("matched_time", "wanted.channel"))).alias("steps"))
    return paths.groupBy(F.array_join("steps.channel", " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("long")).alias("revenue"))


PURCHASE_CHANNEL_PATHS_SQL = f"""
WITH buy AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads WHERE {PURCHASE}),
touch AS (SELECT b.lead_id, b.amount, max(s.visit_date) AS latest,
                 CASE WHEN medium IS NULL THEN 'none' WHEN medium = 'organic' THEN 'organic'
                      ELSE coalesce(source, 'none') END AS channel
          FROM buy AS b JOIN sessions AS s
            ON s.visitor_id = b.visitor_id AND s.visit_date <= b.created_at GROUP BY ALL),
path AS (SELECT lead_id, amount, string_agg(channel, ' > ' ORDER BY latest, channel) AS path
         FROM touch GROUP BY ALL)
SELECT path, count(*) AS purchases, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
FROM path GROUP BY path"""


LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH v AS (SELECT *, regexp_extract(landing_page, '^[^?#]*') AS page FROM sessions),
l AS (SELECT * FROM leads WHERE lead_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY lead_id ORDER BY visitor_id NULLS LAST, created_at NULLS LAST,
        amount NULLS LAST, closing_reason NULLS LAST, status_id NULLS LAST) = 1),
hit AS (SELECT l.*, v.page FROM l JOIN v ON v.visitor_id = l.visitor_id
            AND v.visit_date <= l.created_at
        QUALIFY row_number() OVER (PARTITION BY l.lead_id
                                   ORDER BY v.visit_date DESC, v.page NULLS LAST) = 1),
sales AS (SELECT page, count(*) AS leads, count(CASE WHEN {PURCHASE} THEN 1 END) AS purchases,
                 sum(CASE WHEN {PURCHASE} THEN amount END) AS revenue FROM hit GROUP BY page),
traffic AS (SELECT page, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
            FROM v GROUP BY page)
SELECT t.page, visits, visitors, coalesce(leads, 0) AS leads, coalesce(purchases, 0) AS purchases,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM traffic AS t LEFT JOIN sales AS s ON t.page IS NOT DISTINCT FROM s.page"""

WEEKLY_VISITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT visitor_id, CAST(date_trunc('week', visit_date) AS DATE) AS week
           FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
c AS (SELECT visitor_id, min(week) AS cohort_week FROM w GROUP BY visitor_id),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS visitors, cohort_size, count(*) / cohort_size AS retention
FROM w JOIN c USING (visitor_id) JOIN size USING (cohort_week)
GROUP BY cohort_week, week, cohort_size"""

VISITOR_CHANNEL_PATHS_BY_DAY_SQL = f"""
WITH t AS (SELECT visitor_id, CAST(visit_date AS DATE) AS visit_day,
                  CASE WHEN {PAID} THEN source WHEN medium = 'organic' THEN 'organic'
                       ELSE 'none' END AS label,
                  row_number() OVER (PARTITION BY visitor_id, CAST(visit_date AS DATE)
                      ORDER BY visit_date NULLS LAST, source NULLS LAST, medium NULLS LAST,
                               campaign NULLS LAST) - 1 AS place
           FROM sessions)
SELECT visitor_id, visit_day, CAST(place // 100 + 1 AS INTEGER) AS part,
       list(label ORDER BY place) AS path, count(*) AS visits,
       coalesce(visitor_id IN (SELECT visitor_id FROM leads
                               WHERE {PURCHASE} AND visitor_id IS NOT NULL), false) AS has_purchase
FROM t GROUP BY visitor_id, visit_day, place // 100"""
