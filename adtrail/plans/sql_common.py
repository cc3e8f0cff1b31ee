"""Reference SQL building blocks (DuckDB dialect) shared by the reference queries.

``ATTR_CTE`` defines ``attr``, the last-paid-click attribution mart, and
``MART_CTE`` adds ``mart``, the campaign cost mart.  Both are ``WITH``-clause
fragments; a full statement is ``"WITH " + ATTR_CTE + ", ... SELECT ..."``.
"""

PURCHASE = "(closing_reason = 'Успешная продажа' OR status_id = 142)"
PURCHASE_FLAG = (
    "(coalesce(closing_reason = 'Успешная продажа', false)"
    " OR coalesce(status_id = 142, false))")
PAID = "(medium IS NOT NULL AND medium <> 'organic')"


def round_ratio_sql(num: str, den: str, places: int) -> str:
    """Exact ratio rounded half away from zero, computed with integers."""
    m = 10 ** places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {m} + abs({d})) // (2 * abs({d}))) "
        f"AS DOUBLE) / {m} END)")


def rank_sql(n: str, num: int, den: int) -> str:
    """1-based rank ceil(num/den * n) with integer arithmetic."""
    return f"(({n}) * {num} + {den - 1}) // {den}"


def best_visit_cte(name: str, time_order: str) -> str:
    return f"""{name} AS (
    SELECT visitor_id, visit_date, source, medium, campaign FROM (
        SELECT *, row_number() OVER (
            PARTITION BY visitor_id
            ORDER BY {time_order}, source ASC NULLS LAST, medium ASC NULLS LAST,
                     campaign ASC NULLS LAST) AS rn
        FROM sessions WHERE {PAID}) WHERE rn = 1
)"""


def attribution_cte(name: str, time_order: str) -> str:
    """CTEs ending in ``name``: one paid visit per visitor plus its first later lead."""
    return best_visit_cte(f"{name}_visit", time_order) + f""",
{name}_lead AS (
    SELECT * FROM (
        SELECT b.visitor_id, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
               row_number() OVER (
                   PARTITION BY b.visitor_id
                   ORDER BY l.created_at ASC NULLS LAST, l.lead_id ASC NULLS LAST,
                            l.amount ASC NULLS LAST, l.closing_reason ASC NULLS LAST,
                            l.status_id ASC NULLS LAST) AS rn
        FROM {name}_visit AS b
        JOIN leads AS l ON b.visitor_id = l.visitor_id AND b.visit_date <= l.created_at
    ) WHERE rn = 1
),
{name} AS (
    SELECT b.visitor_id, b.visit_date, b.source AS utm_source, b.medium AS utm_medium,
           b.campaign AS utm_campaign, p.lead_id, p.created_at, p.amount,
           p.closing_reason, p.status_id
    FROM {name}_visit AS b LEFT JOIN {name}_lead AS p ON b.visitor_id = p.visitor_id
)"""


ATTR_CTE = attribution_cte("attr", "visit_date DESC NULLS FIRST")

FUNNEL_CTE = ATTR_CTE + f""",
funnel AS (
    SELECT CAST(visit_date AS DATE) AS visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) AS visitors_count,
           count(lead_id) AS leads_count,
           count(CASE WHEN {PURCHASE} THEN lead_id END) AS purchases_count,
           CAST(sum(CASE WHEN {PURCHASE} THEN amount END) AS BIGINT) AS revenue
    FROM attr
    GROUP BY CAST(visit_date AS DATE), utm_source, utm_medium, utm_campaign
)"""


def spend_cte(name: str, table: str) -> str:
    return f"""{name} AS (
    SELECT CAST(campaign_date AS DATE) AS campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS daily_spent
    FROM {table} WHERE utm_medium <> 'organic'
    GROUP BY CAST(campaign_date AS DATE), utm_source, utm_medium, utm_campaign
)"""


MART_CTE = FUNNEL_CTE + ",\n" + spend_cte("vk", "vk_ads") + ",\n" + spend_cte("ya", "ya_ads") + """,
mart AS (
    SELECT f.visit_date, f.visitors_count, f.utm_source, f.utm_medium, f.utm_campaign,
           f.leads_count, f.purchases_count, f.revenue,
           CAST(coalesce(vk.daily_spent, ya.daily_spent, 0) AS BIGINT) AS total_cost
    FROM funnel AS f
    LEFT JOIN vk ON f.visit_date = vk.campaign_date AND f.utm_source = vk.utm_source
        AND f.utm_medium = vk.utm_medium AND f.utm_campaign = vk.utm_campaign
    LEFT JOIN ya ON f.visit_date = ya.campaign_date AND f.utm_source = ya.utm_source
        AND f.utm_medium = ya.utm_medium AND f.utm_campaign = ya.utm_campaign
)"""
