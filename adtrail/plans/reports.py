"""The marketing dashboard's reports.

Traffic reports read the visit log directly; money reports read the campaign
cost mart.  The mart-based reports keep three deliberately different ROI
definitions, as the dashboard defines them:

* per source and per month: ``100 * sum(revenue - cost) / sum(cost)``, where a
  row without revenue leaves the numerator but keeps its cost in the
  denominator (``unit_economics_by_source`` also drops zero-cost rows);
* overall: ``(sum(revenue) - sum(cost)) / sum(cost)``, a plain ratio.

Ratios divide exact decimals and round half away from zero once; a zero
denominator yields NULL instead of failing the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.expressions import (
    channel, day_label, is_organic, is_paid, is_purchase, micros_between, micros_to_interval,
    month_name_label, month_number_label, month_start, round_ratio)
from adtrail.operators.pairs import count_pairs_at_or_after
from adtrail.operators.percentiles import discrete_percentiles
from adtrail.plans.sql_common import ATTR_CTE, MART_CTE, PAID, PURCHASE, rank_sql, round_ratio_sql


def with_spend(mart: DataFrame) -> DataFrame:
    """Mart rows that carry spend; negative costs stay."""
    return mart.where(F.col("total_cost") != 0)


def daily_visits_by_channel(sessions: DataFrame) -> DataFrame:
    """Visits per day label (dd-MM-yyyy) and channel, ordered by label text then channel."""
    return sessions.groupBy(day_label("visit_date").alias("visit_date"),
                            channel("medium").alias("channel")).agg(
        F.count("visitor_id").alias("visitors_count")).orderBy(
        F.asc_nulls_last("visit_date"), F.asc_nulls_last("channel"))


def _monthly_visits(sessions: DataFrame, keep) -> DataFrame:
    return sessions.where(keep).groupBy(
        "source", month_name_label("visit_date").alias("visit_month")).agg(
        F.count("visitor_id").alias("visitors_count")).orderBy(
        F.asc_nulls_last("visit_month"), F.asc_nulls_last("source"))


def monthly_paid_visits(sessions: DataFrame) -> DataFrame:
    """Paid visits per source and month label ('june     -2023')."""
    return _monthly_visits(sessions, is_paid("medium"))


def monthly_organic_visits(sessions: DataFrame) -> DataFrame:
    """Visits with medium exactly 'organic' per source and month label."""
    return _monthly_visits(sessions, is_organic("medium"))


def _unit_costs(c: F.Column, places: int, scale: int = 1) -> list:
    return [round_ratio(c, F.sum("visitors_count"), places, scale).alias("cpu"),
            round_ratio(c, F.sum("leads_count"), places, scale).alias("cpl"),
            round_ratio(c, F.sum("purchases_count"), places, scale).alias("cppu")]


def _row_roi() -> F.Column:
    """Percent ROI summing ``revenue - cost`` only over rows that have revenue."""
    return round_ratio(F.sum(F.col("revenue") - F.col("total_cost")), F.sum("total_cost"),
                       2, scale=100).alias("roi")


def unit_economics_by_source(mart: DataFrame) -> DataFrame:
    """Cost per visitor, lead, purchase and percent ROI per source, over rows with spend."""
    return with_spend(mart).groupBy("utm_source").agg(
        *_unit_costs(F.sum("total_cost"), 2), _row_roi()).orderBy(F.asc_nulls_last("utm_source"))


def monthly_unit_economics_by_source(mart: DataFrame) -> DataFrame:
    """``unit_economics_by_source`` per click month as well, with the group's sums."""
    return with_spend(mart).groupBy(month_start("visit_date").alias("visit_month"),
                                    "utm_source").agg(
        F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue"),
        *_unit_costs(F.sum("total_cost"), 2), _row_roi())


def total_cost_and_revenue(mart: DataFrame) -> DataFrame:
    """One row: total attributed cost and total attributed revenue."""
    return mart.agg(F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue"))


def unit_economics_overall(mart: DataFrame) -> DataFrame:
    """One row over all mart rows: unit costs and ROI as a plain ratio, 0 places."""
    c, r = F.sum("total_cost"), F.sum("revenue")
    return mart.agg(*_unit_costs(c, 0), round_ratio(r - c, c, 0).alias("roi"))


def attributed_funnel(mart: DataFrame) -> DataFrame:
    """One row: attributed visitors, leads and purchases for the funnel chart."""
    return mart.agg(F.sum("visitors_count").alias("visits"), F.sum("leads_count").alias("leads"),
                    F.sum("purchases_count").alias("purchases"))


def daily_spend_by_source(mart: DataFrame) -> DataFrame:
    """Attributed spend per click day and source over rows with spend."""
    return with_spend(mart).groupBy("visit_date", "utm_source").agg(
        F.sum("total_cost").alias("total_cost")).orderBy(
        F.asc_nulls_last("visit_date"), F.asc_nulls_last("utm_source"))


def daily_revenue_by_source(mart: DataFrame) -> DataFrame:
    """Attributed revenue per click day and source over rows with spend; none is 0."""
    return with_spend(mart).groupBy("visit_date", "utm_source").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("long")).alias("revenue"))


def monthly_roi(mart: DataFrame) -> DataFrame:
    """Revenue, cost and percent ROI per click month label (MM-yyyy), ordered by label."""
    return mart.groupBy(month_number_label("visit_date").alias("visit_month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("total_costs"),
        _row_roi()).orderBy(F.asc_nulls_last("visit_month"))


def monthly_purchases(mart: DataFrame) -> DataFrame:
    """Attributed purchases per click month; the month itself is not returned."""
    return mart.groupBy(month_start("visit_date").alias("_m")).agg(
        F.sum("purchases_count").alias("count_purchases")).select("count_purchases")


def conversion_rates(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Monthly click-to-lead, lead-to-purchase and click-to-purchase percentages.

    A lead counts once per visit row of its visitor in the month, ignoring time.
    The many-to-many join is never formed: visits are counted per visitor and
    month, leads per visitor, and the counts multiplied.
    """
    visits = sessions.groupBy(month_start("visit_date").alias("_m"), "visitor_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_visitor = leads.where(F.col("visitor_id").isNotNull() & F.col("lead_id").isNotNull()) \
        .groupBy("visitor_id").agg(F.count(F.lit(1)).alias("_leads"),
                                   F.count(F.when(is_purchase(), F.lit(1))).alias("_buys"))
    joined = visits.join(per_visitor, "visitor_id", "left")
    zero = F.lit(0).cast("long")
    monthly = joined.groupBy("_m").agg(
        F.count("visitor_id").alias("v"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_leads")), zero).alias("l"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_buys")), zero).alias("p"))
    return monthly.select(round_ratio("l", "v", 3, 100).alias("lcr"),
                          round_ratio("p", "l", 3, 100).alias("pcr"),
                          round_ratio("p", "v", 3, 100).alias("cnvrsn"))


def purchase_leads(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("lead_id").isNotNull() & is_purchase())


def purchases_after_visit(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row: visit-purchase pairs with the lead created at or after the visit."""
    purchases = purchase_leads(leads)
    visits = sessions.join(purchases.select("visitor_id").distinct(), "visitor_id", "left_semi")
    return count_pairs_at_or_after(visits, purchases, "visitor_id",
                                   "visit_date", "created_at").select(
        F.col("pairs").alias("purchases_count"))


def registered_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row: distinct leads whose visitor appears in the visit log at any time."""
    visitors = sessions.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    return leads.where(F.col("lead_id").isNotNull()).join(visitors, "visitor_id", "left_semi") \
        .agg(F.count_distinct("lead_id").alias("leads_count"))


def time_to_purchase_p90(attr: DataFrame) -> DataFrame:
    """One row: 90th discrete percentile of click-to-purchase-lead time, as an interval."""
    d = attr.where(is_purchase()).select(micros_between("visit_date", "created_at").alias("d"))
    p = discrete_percentiles(d, [], "d", {"p90": 0.9})
    return p.select(micros_to_interval("p90").alias("percentile_disc"))


def _mart_sql(body: str) -> str:
    return "WITH " + MART_CTE + "\n" + body


DAILY_VISITS_BY_CHANNEL_SQL = f"""
SELECT strftime(CAST(visit_date AS DATE), '%d-%m-%Y') AS visit_date,
       CASE WHEN {PAID} THEN 'paid_channel' ELSE 'organic' END AS channel,
       count(visitor_id) AS visitors_count
FROM sessions GROUP BY 1, 2"""

_MONTH_LABEL = ("rpad(lower(strftime(CAST(visit_date AS DATE), '%B')), 9, ' ') || '-' "
                "|| strftime(CAST(visit_date AS DATE), '%Y')")
MONTHLY_PAID_VISITS_SQL = f"""
SELECT source, {_MONTH_LABEL} AS visit_month, count(visitor_id) AS visitors_count
FROM sessions WHERE {PAID} GROUP BY 1, 2"""
MONTHLY_ORGANIC_VISITS_SQL = f"""
SELECT source, {_MONTH_LABEL} AS visit_month, count(visitor_id) AS visitors_count
FROM sessions WHERE medium = 'organic' GROUP BY 1, 2"""

_UNIT_COSTS_2 = ", ".join(
    f"{round_ratio_sql('sum(total_cost)', f'sum({c})', 2)} AS {n}"
    for c, n in [("visitors_count", "cpu"), ("leads_count", "cpl"), ("purchases_count", "cppu")])
_ROW_ROI = f"{round_ratio_sql('100 * sum(revenue - total_cost)', 'sum(total_cost)', 2)} AS roi"
UNIT_ECONOMICS_BY_SOURCE_SQL = _mart_sql(f"""
SELECT utm_source, {_UNIT_COSTS_2}, {_ROW_ROI}
FROM mart WHERE total_cost <> 0 GROUP BY utm_source""")
MONTHLY_UNIT_ECONOMICS_BY_SOURCE_SQL = _mart_sql(f"""
SELECT date_trunc('month', visit_date) :: DATE AS visit_month, utm_source,
       CAST(sum(total_cost) AS BIGINT) AS total_cost, CAST(sum(revenue) AS BIGINT) AS revenue,
       {_UNIT_COSTS_2}, {_ROW_ROI}
FROM mart WHERE total_cost <> 0 GROUP BY 1, 2""")
TOTAL_COST_AND_REVENUE_SQL = _mart_sql("""
SELECT CAST(sum(total_cost) AS BIGINT) AS total_cost, CAST(sum(revenue) AS BIGINT) AS revenue
FROM mart""")
_UNIT_COSTS_0 = ", ".join(
    f"{round_ratio_sql('sum(total_cost)', f'sum({c})', 0)} AS {n}"
    for c, n in [("visitors_count", "cpu"), ("leads_count", "cpl"), ("purchases_count", "cppu")])
UNIT_ECONOMICS_OVERALL_SQL = _mart_sql(f"""
SELECT {_UNIT_COSTS_0},
       {round_ratio_sql('sum(revenue) - sum(total_cost)', 'sum(total_cost)', 0)} AS roi
FROM mart""")
ATTRIBUTED_FUNNEL_SQL = _mart_sql("""
SELECT CAST(sum(visitors_count) AS BIGINT) AS visits, CAST(sum(leads_count) AS BIGINT) AS leads,
       CAST(sum(purchases_count) AS BIGINT) AS purchases
FROM mart""")
DAILY_SPEND_BY_SOURCE_SQL = _mart_sql("""
SELECT visit_date, utm_source, CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM mart WHERE total_cost <> 0 GROUP BY 1, 2""")
DAILY_REVENUE_BY_SOURCE_SQL = _mart_sql("""
SELECT visit_date, utm_source, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM mart WHERE total_cost <> 0 GROUP BY 1, 2""")
MONTHLY_ROI_SQL = _mart_sql(f"""
SELECT strftime(visit_date, '%m-%Y') AS visit_month, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(total_cost) AS BIGINT) AS total_costs, {_ROW_ROI}
FROM mart GROUP BY 1""")
MONTHLY_PURCHASES_SQL = _mart_sql("""
SELECT CAST(sum(purchases_count) AS BIGINT) AS count_purchases
FROM mart GROUP BY date_trunc('month', visit_date)""")
CONVERSION_RATES_SQL = f"""
WITH tab AS (
    SELECT date_trunc('month', s.visit_date) AS m,
           count(DISTINCT s.visitor_id) AS v,
           count(l.lead_id) AS l,
           count(CASE WHEN {PURCHASE.replace('closing_reason', 'l.closing_reason')
                             .replace('status_id', 'l.status_id')} THEN l.lead_id END) AS p
    FROM sessions AS s LEFT JOIN leads AS l ON s.visitor_id = l.visitor_id
    GROUP BY 1
)
SELECT {round_ratio_sql('100 * l', 'v', 3)} AS lcr, {round_ratio_sql('100 * p', 'l', 3)} AS pcr,
       {round_ratio_sql('100 * p', 'v', 3)} AS cnvrsn
FROM tab"""
PURCHASES_AFTER_VISIT_SQL = f"""
SELECT count(*) AS purchases_count
FROM sessions AS s JOIN leads AS l
  ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
WHERE l.lead_id IS NOT NULL
  AND {PURCHASE.replace('closing_reason', 'l.closing_reason').replace('status_id', 'l.status_id')}"""
REGISTERED_LEADS_SQL = """
SELECT count(DISTINCT lead_id) AS leads_count FROM leads
WHERE visitor_id IN (SELECT visitor_id FROM sessions WHERE visitor_id IS NOT NULL)"""
TIME_TO_PURCHASE_P90_SQL = "WITH " + ATTR_CTE + f""",
d AS (SELECT epoch_us(created_at) - epoch_us(visit_date) AS d FROM attr
      WHERE {PURCHASE} AND created_at IS NOT NULL AND visit_date IS NOT NULL),
r AS (SELECT d, row_number() OVER (ORDER BY d) AS rn, count(*) OVER () AS n FROM d)
SELECT (SELECT to_microseconds(d) FROM r WHERE rn = {rank_sql('n', 9, 10)}) AS percentile_disc"""
