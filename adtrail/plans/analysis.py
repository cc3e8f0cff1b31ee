"""Campaign, period, cohort and timing analyses built on the two marts.

Grouped percentiles use the exact radix selection of
``adtrail.operators.percentiles``; durations are exact to the microsecond and
returned as day-to-second intervals.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import (
    is_purchase, micros_between, micros_to_interval, month_start, round_ratio)
from adtrail.operators.joins import join_null_safe
from adtrail.operators.percentiles import discrete_percentiles
from adtrail.operators.ranking import Order, pick_first
from adtrail.plans.sql_common import (
    ATTR_CTE, FUNNEL_CTE, MART_CTE, PURCHASE, attribution_cte, rank_sql, round_ratio_sql)
from adtrail.schemas import UTM
from adtrail.session import materialize

LEAD_ROW = ["visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id"]


def _row_roi() -> F.Column:
    return round_ratio(F.sum(F.col("revenue") - F.col("total_cost")), F.sum("total_cost"),
                       2, scale=100)


def campaign_performance(mart: DataFrame) -> DataFrame:
    """Whole-period funnel, revenue, spend, cost per purchase and percent ROI per triple."""
    return mart.groupBy(*UTM).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
        round_ratio(F.sum("total_cost"), F.sum("purchases_count"), 2).alias("cppu"),
        _row_roi().alias("roi"))


def weekly_campaign_costs(mart: DataFrame) -> DataFrame:
    """The cost mart rolled up to ISO weeks (Monday start) per triple, for week-over-week views."""
    week = F.date_trunc("week", F.col("visit_date").cast("timestamp_ntz")).cast("date")
    return mart.groupBy(week.alias("week_start"), *UTM).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"))


def monthly_campaign_summary(mart: DataFrame) -> DataFrame:
    """The cost mart rolled up from click days to click months per triple."""
    return mart.groupBy(month_start("visit_date").alias("visit_month"), *UTM).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"))


def source_spend_share_by_month(mart: DataFrame) -> DataFrame:
    """Each source's attributed spend per click month and its share of the month.

    The share's window holds one row per source of a month, a handful of rows.
    """
    per_source = mart.groupBy(month_start("visit_date").alias("visit_month"), "utm_source").agg(
        F.sum("total_cost").alias("total_cost"))
    month_total = F.sum("total_cost").over(Window.partitionBy("visit_month"))
    return per_source.select(
        "visit_month", "utm_source", "total_cost",
        F.try_divide(F.col("total_cost").cast("double"), month_total.cast("double"))
        .alias("share"))


def cumulative_spend_and_revenue(mart: DataFrame) -> DataFrame:
    """Running attributed spend and revenue per source over click days.

    Each source's window holds one row per click day, bounded by the calendar.
    """
    daily = mart.groupBy("utm_source", "visit_date").agg(
        F.sum("total_cost").alias("day_cost"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("long")).alias("day_revenue"))
    w = (Window.partitionBy("utm_source").orderBy(F.asc_nulls_last("visit_date"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("utm_source", "visit_date", "day_cost", "day_revenue",
                        F.sum("day_cost").over(w).alias("cum_cost"),
                        F.sum("day_revenue").over(w).alias("cum_revenue"))


def _with_percentiles(groups_df: DataFrame, values: DataFrame, groups: list[str], value: str,
                      quantiles: dict, as_interval: bool) -> DataFrame:
    pct = discrete_percentiles(values, groups, value, quantiles)
    out = join_null_safe(groups_df, pct, groups, "left")
    names = list(quantiles)
    conv = micros_to_interval if as_interval else F.col
    return out.select(*[c for c in groups_df.columns],
                      *[conv(n).alias(n) for n in names])


def time_to_lead_percentiles_by_source(attr: DataFrame) -> DataFrame:
    """Per source: credited leads and median and 90th percentile click-to-lead time."""
    rows = materialize(attr.where(F.col("lead_id").isNotNull()).select(
        "utm_source", micros_between("visit_date", "created_at").alias("d")))
    counts = rows.groupBy("utm_source").agg(F.count(F.lit(1)).alias("leads"))
    return _with_percentiles(counts, rows, ["utm_source"], "d",
                             {"p50": 0.5, "p90": 0.9}, True)


def time_to_purchase_by_campaign(attr: DataFrame) -> DataFrame:
    """Per triple: purchases, revenue and discrete p50/p90 click-to-purchase time."""
    rows = materialize(attr.where(is_purchase()).select(
        *UTM, "amount", micros_between("visit_date", "created_at").alias("d")))
    counts = rows.groupBy(*UTM).agg(F.count(F.lit(1)).alias("purchases"),
                                    F.sum("amount").alias("revenue"))
    return _with_percentiles(counts, rows, UTM, "d", {"p50": 0.5, "p90": 0.9}, True)


def lead_status_breakdown(leads: DataFrame) -> DataFrame:
    """Distinct leads and deal amounts per creation month, status and closing reason."""
    return leads.distinct().groupBy(
        month_start("created_at").alias("created_month"), "status_id", "closing_reason").agg(
        F.count_distinct("lead_id").alias("leads"), F.sum("amount").alias("amount"))


def purchase_amount_percentiles(leads: DataFrame) -> DataFrame:
    """Per lead creation month: sales, revenue and discrete amount quartiles and p90."""
    sales = leads.distinct().where(is_purchase() & F.col("amount").isNotNull()).select(
        month_start("created_at").alias("created_month"), "amount")
    counts = sales.groupBy("created_month").agg(F.count(F.lit(1)).alias("purchases"),
                                                F.sum("amount").alias("revenue"))
    return _with_percentiles(counts, sales, ["created_month"], "amount",
                             {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}, False)


def click_cohort_revenue(attr: DataFrame) -> DataFrame:
    """Attributed purchases and revenue by click month and calendar months to the lead."""
    rows = attr.where(is_purchase() & F.col("visit_date").isNotNull())
    months = (12 * (F.year("created_at") - F.year("visit_date"))
              + F.month("created_at") - F.month("visit_date")).cast("int")
    return rows.groupBy(month_start("visit_date").alias("click_month"),
                        months.alias("months_to_lead")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id; rows equal in lead_id are copies, any one represents them."""
    return pick_first(leads, ["lead_id"], [Order.asc(c) for c in LEAD_ROW if c != "lead_id"])


def attribution_coverage(attr: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead creation month: leads, purchases and revenue, and the part the mart credits."""
    credited_ids = attr.where(F.col("lead_id").isNotNull()).select(
        "lead_id", F.lit(True).alias("_credited")).distinct()
    lead = distinct_leads(leads).join(credited_ids, "lead_id", "left")
    credited = F.coalesce(F.col("_credited"), F.lit(False))
    purchase = is_purchase()
    zero = F.lit(0).cast("long")
    return lead.groupBy(month_start("created_at").alias("created_month")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(credited, F.lit(1))).alias("credited_leads"),
        F.count(F.when(purchase, F.lit(1))).alias("purchases"),
        F.count(F.when(purchase & credited, F.lit(1))).alias("credited_purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(purchase & credited, F.col("amount"))), zero)
        .alias("credited_revenue"))


def _mart_sql(body: str, ctes: str = "") -> str:
    return "WITH " + MART_CTE + (",\n" + ctes if ctes else "") + "\n" + body


_ROI_SQL = round_ratio_sql("100 * sum(revenue - total_cost)", "sum(total_cost)", 2)
CAMPAIGN_PERFORMANCE_SQL = _mart_sql(f"""
SELECT utm_source, utm_medium, utm_campaign, count(*) AS active_days,
       CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(total_cost) AS BIGINT) AS total_cost,
       {round_ratio_sql('sum(total_cost)', 'sum(purchases_count)', 2)} AS cppu,
       {_ROI_SQL} AS roi
FROM mart GROUP BY 1, 2, 3""")
MONTHLY_CAMPAIGN_SUMMARY_SQL = _mart_sql("""
SELECT date_trunc('month', visit_date) :: DATE AS visit_month, utm_source, utm_medium,
       utm_campaign, CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM mart GROUP BY 1, 2, 3, 4""")
WEEKLY_CAMPAIGN_COSTS_SQL = _mart_sql("""
SELECT date_trunc('week', visit_date) :: DATE AS week_start, utm_source, utm_medium,
       utm_campaign, CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM mart GROUP BY 1, 2, 3, 4""")
SOURCE_SPEND_SHARE_BY_MONTH_SQL = _mart_sql("""
SELECT visit_month, utm_source, total_cost,
       CASE WHEN sum(total_cost) OVER (PARTITION BY visit_month) = 0 THEN NULL
            ELSE total_cost / sum(total_cost) OVER (PARTITION BY visit_month) END AS share
FROM g""", """g AS (
    SELECT date_trunc('month', visit_date) :: DATE AS visit_month, utm_source,
           CAST(sum(total_cost) AS BIGINT) AS total_cost FROM mart GROUP BY 1, 2)""")
CUMULATIVE_SPEND_AND_REVENUE_SQL = _mart_sql("""
SELECT utm_source, visit_date, day_cost, day_revenue,
       CAST(sum(day_cost) OVER w AS BIGINT) AS cum_cost,
       CAST(sum(day_revenue) OVER w AS BIGINT) AS cum_revenue
FROM d WINDOW w AS (PARTITION BY utm_source ORDER BY visit_date ASC NULLS LAST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""", """d AS (
    SELECT utm_source, visit_date, CAST(sum(total_cost) AS BIGINT) AS day_cost,
           CAST(coalesce(sum(revenue), 0) AS BIGINT) AS day_revenue FROM mart GROUP BY 1, 2)""")


def _pct_sql(alias: str, num: int, den: int) -> str:
    return (f"to_microseconds(max(CASE WHEN rn = {rank_sql('n', num, den)} THEN d END)) "
            f"AS {alias}")


TIME_TO_LEAD_PERCENTILES_BY_SOURCE_SQL = "WITH " + ATTR_CTE + f""",
x AS (SELECT utm_source, epoch_us(created_at) - epoch_us(visit_date) AS d
      FROM attr WHERE lead_id IS NOT NULL),
r AS (SELECT utm_source, d,
             row_number() OVER (PARTITION BY utm_source ORDER BY d) AS rn,
             count(d) OVER (PARTITION BY utm_source) AS n FROM x)
SELECT utm_source, count(*) AS leads, {_pct_sql('p50', 1, 2)}, {_pct_sql('p90', 9, 10)}
FROM r GROUP BY utm_source"""
TIME_TO_PURCHASE_BY_CAMPAIGN_SQL = "WITH " + ATTR_CTE + f""",
x AS (SELECT utm_source, utm_medium, utm_campaign, amount,
             epoch_us(created_at) - epoch_us(visit_date) AS d FROM attr WHERE {PURCHASE}),
r AS (SELECT *, row_number() OVER (PARTITION BY utm_source, utm_medium, utm_campaign
                                   ORDER BY d) AS rn,
             count(d) OVER (PARTITION BY utm_source, utm_medium, utm_campaign) AS n FROM x)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS purchases,
       CAST(sum(amount) AS BIGINT) AS revenue, {_pct_sql('p50', 1, 2)}, {_pct_sql('p90', 9, 10)}
FROM r GROUP BY 1, 2, 3"""
LEAD_STATUS_BREAKDOWN_SQL = """
SELECT date_trunc('month', created_at) :: DATE AS created_month, status_id, closing_reason,
       count(DISTINCT lead_id) AS leads, CAST(sum(amount) AS BIGINT) AS amount
FROM (SELECT DISTINCT * FROM leads) GROUP BY 1, 2, 3"""


def _amount_pct(alias: str, num: int, den: int) -> str:
    return f"max(CASE WHEN rn = {rank_sql('n', num, den)} THEN amount END) AS {alias}"


PURCHASE_AMOUNT_PERCENTILES_SQL = f"""
WITH s AS (SELECT date_trunc('month', created_at) :: DATE AS created_month, amount
           FROM (SELECT DISTINCT * FROM leads) WHERE {PURCHASE} AND amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY created_month ORDER BY amount) AS rn,
             count(*) OVER (PARTITION BY created_month) AS n FROM s)
SELECT created_month, count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS revenue,
       {_amount_pct('p25', 1, 4)}, {_amount_pct('p50', 1, 2)}, {_amount_pct('p75', 3, 4)},
       {_amount_pct('p90', 9, 10)}
FROM r GROUP BY 1"""
CLICK_COHORT_REVENUE_SQL = "WITH " + ATTR_CTE + f"""
SELECT date_trunc('month', visit_date) :: DATE AS click_month,
       CAST(12 * (year(created_at) - year(visit_date)) + month(created_at) - month(visit_date)
            AS INTEGER) AS months_to_lead,
       count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS revenue
FROM attr WHERE {PURCHASE} AND visit_date IS NOT NULL GROUP BY 1, 2"""
ATTRIBUTION_COVERAGE_SQL = "WITH " + ATTR_CTE + f""",
l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id),
c AS (SELECT l.*, l.lead_id IN (SELECT lead_id FROM attr WHERE lead_id IS NOT NULL) AS cr,
             coalesce({PURCHASE}, false) AS pu FROM l)
SELECT date_trunc('month', created_at) :: DATE AS created_month, count(*) AS leads,
       count(*) FILTER (WHERE cr) AS credited_leads, count(*) FILTER (WHERE pu) AS purchases,
       count(*) FILTER (WHERE pu AND cr) AS credited_purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE pu), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE pu AND cr), 0) AS BIGINT) AS credited_revenue
FROM c GROUP BY 1"""


def attribution_model_comparison(last_click: DataFrame, first_click: DataFrame,
                                 lead_touch: DataFrame, linear: DataFrame) -> DataFrame:
    """Each source's revenue under four attribution models, side by side.

    The arguments are the results of the functions of ``attribution`` with these names.
    """
    revenue = F.when(is_purchase(), F.col("amount"))
    credited = {
        "last_click_revenue": last_click.where(is_purchase()).select("utm_source", revenue),
        "first_click_revenue": first_click.where(is_purchase()).select("utm_source", revenue),
        "lead_touch_revenue": lead_touch.where(
            F.col("is_purchase") & F.col("visit_date").isNotNull()).select("utm_source", "amount"),
        "linear_revenue": linear.select("utm_source", "credited_revenue"),
    }
    models = [rows.toDF("utm_source", model) for model, rows in credited.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), models)
    zero = {m: F.lit(0).cast("double" if m == "linear_revenue" else "long") for m in credited}
    return every.groupBy("utm_source").agg(
        *[F.coalesce(F.sum(m), zero[m]).alias(m) for m in credited])


def closed_month_restatement(then: DataFrame, now: DataFrame, month: date) -> DataFrame:
    """A month's campaign funnel as it stood when the month closed, and as it stands now.

    ``then`` and ``now`` are two versions of ``marts.campaign_funnel``.  A version without
    a campaign day counts 0 there and has no revenue.
    """
    figures = {"visitors": "visitors_count", "leads": "leads_count",
               "purchases": "purchases_count", "revenue": "revenue"}
    keys = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
    versions = [df.select(*keys, *[F.col(c).alias(f"{name}_{v}") for name, c in figures.items()])
                for v, df in (("then", then), ("now", now))]
    zero = F.lit(0).cast("long")
    both = versions[0].unionByName(versions[1], allowMissingColumns=True).where(
        F.trunc("visit_date", "month") == F.lit(month))
    sums = [(f"{name}_{v}", F.sum(f"{name}_{v}")) for name in figures for v in ("then", "now")]
    return both.groupBy(*keys).agg(*[
        (s if c.startswith("revenue") else F.coalesce(s, zero)).alias(c) for c, s in sums])


ATTRIBUTION_MODEL_COMPARISON_SQL = (
    "WITH " + attribution_cte("last_click", "visit_date DESC NULLS FIRST") + ",\n"
    + attribution_cte("first_click", "visit_date ASC NULLS LAST") + f""",
p AS (SELECT DISTINCT * FROM leads WHERE {PURCHASE}),
touch AS (SELECT p.lead_id, p.amount, s.source,
                 row_number() OVER (PARTITION BY p.lead_id ORDER BY s.visit_date DESC,
                     s.source NULLS LAST, s.medium NULLS LAST, s.campaign NULLS LAST) AS rn,
                 count(*) OVER (PARTITION BY p.lead_id) AS k
          FROM p JOIN sessions AS s ON s.visitor_id = p.visitor_id AND s.visit_date <= p.created_at
          WHERE s.medium IS NOT NULL AND s.medium <> 'organic'),
every AS (
    SELECT utm_source, amount AS a, 0 AS b, 0 AS c, 0.0::DOUBLE AS d FROM last_click WHERE {PURCHASE}
    UNION ALL SELECT utm_source, 0, amount, 0, 0 FROM first_click WHERE {PURCHASE}
    UNION ALL SELECT source, 0, 0, amount, 0 FROM touch WHERE rn = 1
    UNION ALL SELECT source, 0, 0, 0, amount / k FROM touch WHERE amount IS NOT NULL)
SELECT utm_source, CAST(coalesce(sum(a), 0) AS BIGINT) AS last_click_revenue,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS first_click_revenue,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS lead_touch_revenue,
       coalesce(sum(d), 0) AS linear_revenue
FROM every GROUP BY utm_source""")

_FUNNEL_THEN = FUNNEL_CTE.replace(
    "FROM sessions", "FROM (SELECT * FROM sessions WHERE visit_date < TIMESTAMP '2023-07-01')").replace(
    "JOIN leads", "JOIN (SELECT * FROM leads WHERE created_at < TIMESTAMP '2023-07-01')").replace(
    "attr", "attr_then").replace("funnel", "funnel_then")
CLOSED_MONTH_RESTATEMENT_SQL = "WITH " + FUNNEL_CTE + ",\n" + _FUNNEL_THEN + """
SELECT coalesce(t.visit_date, n.visit_date) AS visit_date,
       coalesce(t.utm_source, n.utm_source) AS utm_source,
       coalesce(t.utm_medium, n.utm_medium) AS utm_medium,
       coalesce(t.utm_campaign, n.utm_campaign) AS utm_campaign,
       coalesce(t.visitors_count, 0) AS visitors_then, coalesce(n.visitors_count, 0) AS visitors_now,
       coalesce(t.leads_count, 0) AS leads_then, coalesce(n.leads_count, 0) AS leads_now,
       coalesce(t.purchases_count, 0) AS purchases_then,
       coalesce(n.purchases_count, 0) AS purchases_now,
       t.revenue AS revenue_then, n.revenue AS revenue_now
FROM funnel_then AS t FULL JOIN funnel AS n
  ON t.visit_date = n.visit_date AND t.utm_source IS NOT DISTINCT FROM n.utm_source
 AND t.utm_medium IS NOT DISTINCT FROM n.utm_medium
 AND t.utm_campaign IS NOT DISTINCT FROM n.utm_campaign
WHERE date_trunc('month', coalesce(t.visit_date, n.visit_date)) = DATE '2023-06-01'"""
