"""Sales with the id of the ad click that earned them, as ad platforms take them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.joins import join_null_safe
from adtrail.plans.attribution import lead_touch_attribution, paid_visits
from adtrail.plans.sql_common import PAID, PURCHASE
from adtrail.schemas import UTM

CONVERSION_COLUMNS = ["lead_id", "click_id", "click_time", *UTM, "created_at", "amount"]
# The first non-empty value of the parameter click_id, before any '#'.
CLICK_ID = r"^[^#]*?[?&]click_id=([^?&#]+)"


def click_conversions(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per purchase; ``click_id`` is NULL if no paid click with an id earned it.

    The click is the visitor's latest paid visit up to the purchase.  Of several rows of
    that visit, the smallest click id counts.  Landing pages can be kilobytes long, so ids
    are cut out of them before anything is shuffled.
    """
    sales = lead_touch_attribution(sessions, leads).where("is_purchase").withColumnRenamed(
        "visit_date", "click_time")
    touch = ["visitor_id", "click_time", *UTM]
    found = F.regexp_extract("landing_page", CLICK_ID, 1)
    clicks = sessions.withColumn("click_id", found).where("click_id <> ''")
    ids = paid_visits(clicks, "click_id").toDF(*touch, "click_id").groupBy(*touch).agg(
        F.min("click_id").alias("click_id"))
    return join_null_safe(sales, ids, touch, "left").select(*CONVERSION_COLUMNS)


EXPORT_CLICK_CONVERSIONS_SQL = f"""
WITH lead AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount FROM leads WHERE {PURCHASE}),
touch AS (SELECT l.*, s.visit_date, s.source, s.medium, s.campaign,
                 nullif(regexp_extract(split_part(s.landing_page, '#', 1),
                                       '[?&]click_id=([^?&]+)', 1), '') AS click_id,
                 rank() OVER (PARTITION BY l.lead_id ORDER BY s.visit_date DESC, s.source NULLS LAST,
                     s.medium NULLS LAST, s.campaign NULLS LAST) AS nth
          FROM lead AS l JOIN sessions AS s
            ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
          WHERE {PAID.replace('medium', 's.medium')})
SELECT lead_id, min(click_id) AS click_id, visit_date AS click_time, source AS utm_source,
       medium AS utm_medium, campaign AS utm_campaign, created_at, amount
FROM touch WHERE nth = 1 GROUP BY ALL HAVING min(click_id) IS NOT NULL"""
