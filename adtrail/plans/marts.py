"""The campaign cost mart and its parts.

``campaign_funnel`` counts the attribution mart per click day and UTM triple.
``daily_ad_spend`` sums each platform's paid spend per campaign day.
``campaign_costs`` joins the two: a row takes the first platform's total for
its exact key, else the second's, else 0; totals are never added, and spend
that no attributed visit matches is dropped.  A NULL key part forms a group
of its own but never matches spend.

Plan shape: the two spend tables are unioned and reduced in one aggregate to
one row per key with a total per platform, so the mart needs a single join,
and both sides of it arrive hash-partitioned on the same four columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import day, is_paid, is_purchase
from adtrail.plans.sql_common import FUNNEL_CTE, MART_CTE, spend_cte
from adtrail.schemas import CAMPAIGN_KEY, UTM

SPEND_KEY = ["campaign_date", *UTM]
FUNNEL_COLUMNS = ["visit_date", *UTM, "visitors_count", "leads_count",
                  "purchases_count", "revenue"]
COST_COLUMNS = ["visit_date", "visitors_count", *UTM, "leads_count",
                "purchases_count", "revenue", "total_cost"]
# Sums over a campaign day's attribution rows.  Unlike the mart's columns they can be
# subtracted: revenue is NULL there while no purchase has an amount (``amounts`` is 0).
PARTS = ["rows", "visitors_count", "leads_count", "purchases_count", "amounts", "revenue"]


def cost_display() -> list:
    """Display order of the campaign cost mart: revenue descending, then day and tags."""
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last("visit_date"),
            F.desc_nulls_last("visitors_count"), F.asc_nulls_last("utm_source"),
            F.asc_nulls_last("utm_medium"), F.asc_nulls_last("utm_campaign")]


def campaign_funnel(attr: DataFrame) -> DataFrame:
    """Visitors, leads, purchases and revenue per click day and UTM triple."""
    purchase = is_purchase()
    return attr.groupBy(day("visit_date").alias("visit_date"), *UTM).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(purchase, F.col("lead_id"))).alias("purchases_count"),
        F.sum(F.when(purchase, F.col("amount"))).alias("revenue"),
    ).select(*FUNNEL_COLUMNS)


def funnel_parts(attr_rows: DataFrame, sign: int | Column = 1, *others: str) -> DataFrame:
    """What each attribution row adds to its campaign day, times ``sign``; keeps ``others``."""
    lead, purchase = F.col("lead_id").isNotNull(), is_purchase()
    sale = purchase & F.col("amount").isNotNull()
    parts = [F.lit(True), F.col("visitor_id").isNotNull(), lead, lead & purchase, sale]
    return attr_rows.select(
        *others, day("visit_date").alias("visit_date"), *UTM,
        *[(part.cast("long") * sign).alias(c) for part, c in zip(parts, PARTS)],
        F.when(sale, F.col("amount") * sign).otherwise(0).cast("long").alias("revenue"))


def add_parts(parts: DataFrame, *others: str) -> DataFrame:
    return parts.groupBy(*others, *CAMPAIGN_KEY).agg(*[F.sum(c).alias(c) for c in PARTS])


def tagged_spend(spend_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Paid spend records of all platforms in one frame, tagged by platform."""
    frames = []
    for position, (platform, df) in enumerate(spend_tables):
        frames.append(df.where(is_paid("utm_medium")).select(
            F.lit(platform).alias("platform"), F.lit(position).alias("_precedence"),
            day("campaign_date").alias("campaign_date"), *UTM, "daily_spent"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_ad_spend(spend_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Paid spend per platform, campaign day and UTM triple (NULL is a group value)."""
    return tagged_spend(spend_tables).groupBy("platform", *SPEND_KEY).agg(
        F.sum("daily_spent").alias("daily_spent")).select(
        "platform", *SPEND_KEY, "daily_spent")


def spend_by_key(spend_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per spend key with the cost the mart uses: the first platform's sum wins."""
    tagged = tagged_spend(spend_tables)
    sums = [F.sum(F.when(F.col("_precedence") == i, F.col("daily_spent"))).alias(f"_spend{i}")
            for i in range(len(spend_tables))]
    return tagged.groupBy(*SPEND_KEY).agg(*sums).select(
        *SPEND_KEY, F.coalesce(*[F.col(f"_spend{i}") for i in range(len(spend_tables))])
        .alias("spend"))


def attach_spend(funnel: DataFrame, spend_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add ``total_cost`` to funnel rows by exact four-column key (NULL matches nothing)."""
    spend = spend_by_key(spend_tables).withColumnRenamed("campaign_date", "visit_date")
    joined = funnel.join(spend, CAMPAIGN_KEY, "left")
    return joined.select(*[c for c in COST_COLUMNS if c != "total_cost"],
                         F.coalesce(F.col("spend"), F.lit(0).cast("long")).alias("total_cost"))


def campaign_costs(attr: DataFrame, spend_tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """The campaign cost mart: funnel plus attributed spend per click day and triple."""
    return attach_spend(campaign_funnel(attr), spend_tables).select(*COST_COLUMNS)


def top_campaigns_by_revenue(mart: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` leading mart rows in display order, ranked 1..k."""
    top = mart.orderBy(*cost_display()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*cost_display()))).select(
        F.col("rank").cast("int"), *COST_COLUMNS)


def campaign_costs_for_period(mart: DataFrame, first_day: str = "2023-06-01",
                              last_day: str = "2023-06-30") -> DataFrame:
    """Mart rows whose click day lies in [first_day, last_day].

    The mart is computed on the full history and filtered afterwards: filtering
    visits first would change which click is last.
    """
    return mart.where(F.col("visit_date").between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


CAMPAIGN_FUNNEL_SQL = "WITH " + FUNNEL_CTE + "\nSELECT * FROM funnel"
CAMPAIGN_COSTS_SQL = "WITH " + MART_CTE + "\nSELECT * FROM mart"
DAILY_AD_SPEND_SQL = "WITH " + spend_cte("vk", "vk_ads") + ",\n" + spend_cte("ya", "ya_ads") + """
SELECT 'vk_ads' AS platform, * FROM vk
UNION ALL
SELECT 'ya_ads' AS platform, * FROM ya"""
TOP_CAMPAIGNS_BY_REVENUE_SQL = "WITH " + MART_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, *
FROM mart
WINDOW w AS (ORDER BY revenue DESC NULLS LAST, visit_date ASC NULLS LAST,
             visitors_count DESC NULLS LAST, utm_source ASC NULLS LAST,
             utm_medium ASC NULLS LAST, utm_campaign ASC NULLS LAST)
QUALIFY rank <= 15"""
CAMPAIGN_COSTS_FOR_PERIOD_SQL = "WITH " + MART_CTE + """
SELECT * FROM mart WHERE visit_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'"""
