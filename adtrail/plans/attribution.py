"""Attribution marts: which paid click gets the credit for a visitor or a lead.

``last_paid_click`` is the attribution mart every cost report reads: each
visitor is credited to their latest paid visit, and at most one lead created
at or after that visit is attached.  The credit is decided per visitor, not
per lead: a paid visit after a lead wins and that lead drops out, while later
organic visits change nothing.

Plan shape: paid visits are reduced to one row per visitor with a partial
aggregate (``pick_first``).  Leads are reduced to the first per visitor and day
before they meet the visit; only those of the visit's own day are compared one
by one.  A last partial aggregate keeps the first lead per visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.expressions import is_paid, is_purchase, ntz_micros
from adtrail.operators.asof import asof_latest
from adtrail.operators.ranking import Order, pick_first
from adtrail.operators.joins import drop_unlisted, join_null_safe
from adtrail.operators.range_sums import range_sums
from adtrail.session import materialize
from adtrail.plans.sql_common import ATTR_CTE, PAID, PURCHASE, PURCHASE_FLAG, attribution_cte

LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTION_COLUMNS = ["visitor_id", "visit_date", "utm_source", "utm_medium",
                       "utm_campaign", *LEAD_COLUMNS]
# Ties between visits at the same instant go to the smallest tags, NULLs last.
TAG_ORDER = [Order.asc("source"), Order.asc("medium"), Order.asc("campaign")]
# Among eligible leads the earliest wins; the remaining columns break ties.
LEAD_ORDER = [Order.asc(c) for c in LEAD_COLUMNS]


def attribution_display() -> list:
    """Display order of the attribution mart: amount descending, then visit and tags."""
    return [F.desc_nulls_last("amount"), F.asc_nulls_last("visit_date"),
            F.asc_nulls_last("utm_source"), F.asc_nulls_last("utm_medium"),
            F.asc_nulls_last("utm_campaign"), F.asc_nulls_last("visitor_id")]


def paid_visits(sessions: DataFrame, *others: str) -> DataFrame:
    """Visits with a non-NULL medium other than exactly 'organic'; keeps the columns ``others``."""
    return sessions.where(is_paid("medium")).select(
        "visitor_id", "visit_date", "source", "medium", "campaign", *others)


def attach_first_lead(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach to each visitor's credited visit the first lead at or after it.

    ``visits`` has one row per visitor (NULL included).  Leads match on equal
    non-NULL ``visitor_id`` and ``created_at >= visit_date``; the earliest wins.

    A visitor may hold a tenth of all leads.  For days after the visit, the
    visitor's first lead of each day is enough, so leads are reduced to those by
    a partial aggregate before the join.  Leads of the visit's own day join on
    visitor and day.  Most visitors have no lead, so the first lead is chosen
    among the matches alone and then joined to the visits.
    """
    known = visits.where(F.col("visitor_id").isNotNull()).withColumn(
        "_visit_day", F.col("visit_date").cast("date"))
    lead = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), F.col("created_at").cast("date").alias("_day"),
        *LEAD_COLUMNS)
    first_of_day = pick_first(lead, ["_lead_visitor", "_day"], LEAD_ORDER, LEAD_COLUMNS)
    same_visitor = F.col("visitor_id") == F.col("_lead_visitor")
    later_days = known.join(first_of_day, same_visitor & (F.col("_day") > F.col("_visit_day")))
    same_day = known.join(lead, same_visitor & (F.col("_day") == F.col("_visit_day"))
                          & (F.col("created_at") >= F.col("visit_date")))
    found = pick_first(later_days.unionByName(same_day).select("_lead_visitor", *LEAD_COLUMNS),
                       ["_lead_visitor"], LEAD_ORDER)
    credited = known.join(found, same_visitor, "left").drop("_visit_day", "_lead_visitor")
    no_id = visits.where(F.col("visitor_id").isNull()).select(
        "*", *[F.lit(None).cast(leads.schema[c].dataType).alias(c) for c in LEAD_COLUMNS])
    return credited.unionByName(no_id).select(
        "visitor_id", "visit_date",
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"), *LEAD_COLUMNS)


def latest_paid_visit(sessions: DataFrame) -> DataFrame:
    """Each visitor's latest paid visit; a NULL time counts as latest, ties go to the smallest tags."""
    return pick_first(paid_visits(sessions), ["visitor_id"],
                      [Order.desc("visit_date", nulls_last=False), *TAG_ORDER])


def last_paid_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The attribution mart: one row per visitor (NULL included) with a paid visit.

    The visit is the latest paid one (a NULL visit time counts as latest; ties
    go to the smallest source, medium, campaign).  The lead is the first one
    created at or after that visit, or NULLs when there is none.
    """
    return attach_first_lead(latest_paid_visit(sessions), leads)


def first_paid_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """First-paid-click attribution: the earliest paid visit gets the credit.

    Same columns and lead rule as ``last_paid_click``; a NULL visit time is
    chosen only when all of a visitor's paid visits have one.
    """
    earliest = pick_first(paid_visits(sessions), ["visitor_id"],
                          [Order.asc("visit_date", nulls_last=True), *TAG_ORDER])
    return attach_first_lead(earliest, leads)


def top_paid_clicks(attr: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading rows of the attribution mart in display order, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so the mart is never sorted as a whole.
    """
    top = attr.orderBy(*attribution_display()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*attribution_display())))
    return ranked.select(F.col("rank").cast("int"), *ATTRIBUTION_COLUMNS)


def one_row_per_lead(leads: DataFrame) -> DataFrame:
    """One row per distinct lead_id: repeated rows count once."""
    columns = ["visitor_id", "created_at", "amount", "closing_reason", "status_id"]
    return pick_first(leads, ["lead_id"], [Order.asc(c) for c in columns], columns)


def lead_touch_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per-lead attribution: each lead credited to the latest paid visit at or before it.

    Unlike ``last_paid_click`` a later paid visit does not hide the lead.  The
    touch is found with an as-of lookup by visitor, which never forms the
    visit-lead pairs of a visitor.
    """
    per_lead = materialize(one_row_per_lead(leads))
    lead_visits = drop_unlisted(paid_visits(sessions), per_lead, "visitor_id")
    touch = asof_latest(per_lead, lead_visits, key="visitor_id", left_id="lead_id",
                        left_time="created_at", right_time="visit_date",
                        tie_order=TAG_ORDER, payload=["source", "medium", "campaign"])
    touch = touch.withColumnRenamed("lead_id", "_lid")
    joined = per_lead.join(touch, per_lead["lead_id"].eqNullSafe(touch["_lid"]), "left")
    return joined.select(
        "lead_id", "visitor_id", "created_at", "amount",
        is_purchase().alias("is_purchase"),
        F.col("matched_time").alias("visit_date"),
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"))


def _purchases(leads: DataFrame) -> DataFrame:
    """Distinct purchase leads with an amount, a visitor and a creation time."""
    return leads.distinct().where(is_purchase() & F.col("amount").isNotNull()
                                  & F.col("visitor_id").isNotNull()
                                  & F.col("created_at").isNotNull()).select(
        "visitor_id", "lead_id", "created_at", "amount")


def _paid_touches(sessions: DataFrame, buys: DataFrame) -> DataFrame:
    """Paid visits of buyers, one row per distinct touch with its count ``_c``.

    Only visitors with a purchase can receive credit, so the touches are cut
    to them first (a semi-join on the buyers' ids); everything after works on
    buyers' touches only.
    """
    buyers = buys.select("visitor_id").distinct()
    return paid_visits(sessions).where(F.col("visitor_id").isNotNull()
                                       & F.col("visit_date").isNotNull()) \
        .join(buyers, "visitor_id", "left_semi") \
        .groupBy("visitor_id", "visit_date", "source", "medium", "campaign").agg(
        F.count(F.lit(1)).alias("_c"))


def _count_givers(touches: DataFrame, per_buy: DataFrame) -> DataFrame:
    """Distinct purchases that credit each click day and UTM triple, and all their rows.

    A purchase stored in several rows counts once, by the latest of them.  ``rows`` also
    tells apart groups that have credit, but only from leads without an id.
    """
    same_lead = Window.partitionBy("visitor_id", "lead_id").orderBy(F.desc("created_at"))
    once = F.col("lead_id").isNotNull() & (F.row_number().over(same_lead) == 1)
    marked = per_buy.select("visitor_id", "created_at", once.cast("int").alias("_once"),
                            F.lit(1).alias("_any"))
    first_touch = touches.groupBy(
        "visitor_id", F.col("visit_date").cast("date").alias("visit_date"),
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign")).agg(F.min("visit_date").alias("_first"))
    return range_sums(first_touch, marked, "visitor_id", "_first", "created_at",
                      ["_once", "_any"], after=True, out=["_purchases", "_rows"]).groupBy(
        "visit_date", "utm_source", "utm_medium", "utm_campaign").agg(
        F.sum("_purchases").cast("long").alias("purchases"), F.sum("_rows").alias("rows"))


def _weighted_paid_attribution(buys: DataFrame, touches: DataFrame,
                               line: str = "visitor_id") -> DataFrame:
    """Split each purchase over its touches in proportion to the touches' weight ``_tw``.

    Purchases and touches meet when they share ``line``: the visitor, or a part of
    the visitor's time line.

    A purchase's touches are the visitor's touches at or before the lead's
    creation.  A touch weighing ``_tw`` (its row count times a factor that
    depends on the touch alone) receives ``amount * _tw / S``, where S is the
    purchase's total touch weight.  Both S and each touch's summed
    ``amount / S`` over later purchases are range sums, so no (visit,
    purchase) pair is formed.  Output: credit and the number of purchases
    giving credit per click day and UTM triple.
    """
    touches = materialize(touches)
    per_buy = materialize(range_sums(
        buys, touches, line, "created_at", "visit_date", "_tw",
        after=False, out="_norm").where(F.col("_norm") > 0).withColumn(
        "_share", F.col("amount") / F.col("_norm")))
    credit = range_sums(touches, per_buy, line, "visit_date", "created_at", "_share",
                        after=True, out="_credit")
    group = [F.col("visit_date").cast("date").alias("visit_date"),
             F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
             F.col("campaign").alias("utm_campaign")]
    revenue = credit.groupBy(*group).agg(
        F.sum(F.col("_tw") * F.col("_credit")).alias("credited_revenue"))
    keys = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
    return join_null_safe(revenue, _count_givers(touches, per_buy), keys).where("rows > 0").select(
        *keys, "credited_revenue", "purchases")


def linear_paid_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Split each purchase equally over the buyer's paid visits up to the lead.

    A purchase's touches are the visitor's paid visit rows (repeats count
    separately) at or before the lead's creation; each of its k touches gets
    amount / k.  Credit and the number of purchases giving credit are totalled
    per click day and UTM triple.

    No (visit, purchase) pair is formed: k is a range count per purchase, a
    visit's credit is the range sum of ``amount / k`` over the visitor's later
    purchases, and a group's purchase count is the number of the visitor's
    purchases at or after their first touch in the group.
    """
    buys = _purchases(leads)
    touches = _paid_touches(sessions, buys).withColumn("_tw", F.col("_c").cast("double"))
    return _weighted_paid_attribution(buys, touches)


# Half-lives in one block of a time line.  Touches a whole block older than another
# weigh less than 2^-256 of it, far below the rounding of a double.
_BLOCK = 256


def time_decay_attribution(sessions: DataFrame, leads: DataFrame,
                           half_life_days: float = 7.0) -> DataFrame:
    """Split each purchase over the buyer's paid touches, halving a touch's weight per half-life.

    Touches are as in ``linear_paid_attribution``.  A touch made d days before
    the lead weighs ``2 ** (-d / half_life_days)`` per visit row, and the
    purchase amount is divided in proportion to the weights, so recent clicks
    earn more.  Credit and the purchases giving credit are totalled per click
    day and UTM triple.

    The kernel factors as ``2 ** (v / h) * 2 ** (-t / h)``: the lead's factor
    cancels in the ratio, so each touch carries the fixed weight
    ``2 ** ((v - a) / h)`` and the split is a weighted range sum.  To keep
    weights within a double's range for any half-life, time is cut into blocks
    of 256 half-lives.  A purchase is split in the block of its latest touch, over
    the touches of that block and the one before, weighed from the block's start.
    """
    half_life_us = float(half_life_days) * 86400.0 * 1e6
    span = F.lit(_BLOCK * half_life_us)

    def block(time: str) -> F.Column:
        return F.floor(ntz_micros(time) / span)

    def line() -> F.Column:
        return F.concat_ws(" ", "visitor_id", "_anchor")

    buys = _purchases(leads).withColumn("_block", block("created_at"))
    touches = materialize(_paid_touches(sessions, buys).withColumn("_block", block("visit_date")))
    blocks = touches.select("visitor_id", "_block", "visit_date").unionByName(
        buys.select("visitor_id", "_block"), allowMissingColumns=True).groupBy(
        "visitor_id", "_block").agg(F.min("visit_date").alias("_from"))
    earlier = Window.partitionBy("visitor_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max(
        F.when(F.col("_from").isNotNull(), F.col("_block"))).over(earlier))
    anchored = buys.join(blocks, ["visitor_id", "_block"]).withColumn(
        "_anchor", F.when(F.col("_from") <= F.col("created_at"), F.col("_block"))
        .otherwise(F.col("_before"))).where(F.col("_anchor").isNotNull()).withColumn(
        "_line", line()).drop("_block", "_from", "_before", "_anchor")
    exponent = (ntz_micros("visit_date") - F.col("_anchor") * span) / F.lit(half_life_us)
    weighted = touches.withColumn(
        "_anchor", F.explode(F.array(F.col("_block"), F.col("_block") + 1))).withColumn(
        "_tw", F.col("_c") * F.pow(F.lit(2.0), exponent)).withColumn("_line", line()).drop(
        "_block", "_anchor")
    return _weighted_paid_attribution(anchored, weighted, "_line")


def position_based_attribution(sessions: DataFrame, leads: DataFrame,
                               first_share: float = 0.4, last_share: float = 0.4) -> DataFrame:
    """U-shaped attribution: 40% to the first and last paid touch, 20% over the rest.

    Touches are as in ``linear_paid_attribution`` and are ordered by visit
    time, then source, medium, campaign (NULLs last).  With one touch it gets
    the whole amount; with two, each gets half; with k >= 3 the first and last
    get ``first_share`` and ``last_share`` and the k - 2 middle touches split
    the rest equally.  Credit and the purchases giving credit are totalled per
    click day and UTM triple.

    Every touch first receives the middle share by a range sum; the first and
    last touches then receive their difference to the end shares, found with
    a per-visitor first-touch aggregate and an as-of lookup of the last touch.
    """
    buys = _purchases(leads)
    touches = materialize(_paid_touches(sessions, buys))
    k = F.col("_touches")
    amount = F.col("amount").cast("double")
    middle = F.when(k >= 3, amount * (1.0 - first_share - last_share) / (k - 2))
    per_buy = materialize(range_sums(
        buys, touches, "visitor_id", "created_at", "visit_date", "_c",
        after=False, out="_touches").where(k > 0).withColumn(
        "_middle", F.coalesce(middle, F.lit(0.0))).withColumn(
        "_first_extra", F.when(k == 1, amount).when(k == 2, amount / 2)
        .otherwise(amount * first_share - F.col("_middle"))).withColumn(
        "_last_extra", F.when(k == 1, F.lit(0.0)).when(k == 2, amount / 2)
        .otherwise(amount * last_share - F.col("_middle"))).withColumn(
        "_buy", F.monotonically_increasing_id()))

    keys = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]

    def as_group(date_col, s, m, c):
        return [F.col(date_col).cast("date").alias("visit_date"), F.col(s).alias("utm_source"),
                F.col(m).alias("utm_medium"), F.col(c).alias("utm_campaign")]

    spread = range_sums(touches, per_buy, "visitor_id", "visit_date", "created_at", "_middle",
                        after=True, out="_credit").select(
        *as_group("visit_date", "source", "medium", "campaign"),
        (F.col("_c") * F.col("_credit")).alias("_credit"))
    order = [Order.asc("visit_date"), *TAG_ORDER]
    first = pick_first(touches, ["visitor_id"], order,
                       ["visit_date", "source", "medium", "campaign"])
    first_credit = per_buy.join(first, "visitor_id").select(
        *as_group("visit_date", "source", "medium", "campaign"),
        F.col("_first_extra").alias("_credit"))
    last = asof_latest(per_buy, touches, key="visitor_id", left_id="_buy",
                       left_time="created_at", right_time="visit_date", tie_order=TAG_ORDER,
                       payload=["source", "medium", "campaign"], tie_last=True)
    last_credit = per_buy.select("_buy", "_last_extra").join(last, "_buy").select(
        *as_group("matched_time", "source", "medium", "campaign"),
        F.col("_last_extra").alias("_credit"))
    revenue = spread.unionByName(first_credit).unionByName(last_credit).groupBy(*keys).agg(
        F.sum("_credit").alias("credited_revenue"))

    return join_null_safe(revenue, _count_givers(touches, per_buy), keys).where("rows > 0").select(
        *keys, "credited_revenue", "purchases")


POSITION_BASED_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS pid FROM (SELECT DISTINCT * FROM leads)
           WHERE {PURCHASE} AND amount IS NOT NULL AND visitor_id IS NOT NULL),
pairs AS (SELECT p.pid, p.lead_id, p.amount, s.visit_date, s.source, s.medium, s.campaign
          FROM p JOIN sessions AS s ON s.visitor_id = p.visitor_id AND s.visit_date <= p.created_at
          WHERE s.medium IS NOT NULL AND s.medium <> 'organic'),
k AS (SELECT *, count(*) OVER (PARTITION BY pid) AS k,
             row_number() OVER (PARTITION BY pid ORDER BY visit_date, source ASC NULLS LAST,
                                medium ASC NULLS LAST, campaign ASC NULLS LAST) AS pos
      FROM pairs),
w AS (SELECT *, CASE WHEN k = 1 THEN amount
                     WHEN k = 2 THEN amount / 2
                     WHEN pos = 1 OR pos = k THEN amount * 0.4
                     ELSE amount * 0.2 / (k - 2) END AS credit FROM k)
SELECT CAST(visit_date AS DATE) AS visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, sum(credit) AS credited_revenue,
       count(DISTINCT lead_id) AS purchases
FROM w GROUP BY 1, 2, 3, 4"""


LINEAR_PAID_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS pid FROM (SELECT DISTINCT * FROM leads)
           WHERE {PURCHASE} AND amount IS NOT NULL AND visitor_id IS NOT NULL),
pairs AS (SELECT p.pid, p.lead_id, p.amount, s.visit_date, s.source, s.medium, s.campaign
          FROM p JOIN sessions AS s ON s.visitor_id = p.visitor_id AND s.visit_date <= p.created_at
          WHERE s.medium IS NOT NULL AND s.medium <> 'organic'),
k AS (SELECT *, count(*) OVER (PARTITION BY pid) AS k FROM pairs)
SELECT CAST(visit_date AS DATE) AS visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, sum(amount / k) AS credited_revenue,
       count(DISTINCT lead_id) AS purchases
FROM k GROUP BY 1, 2, 3, 4"""

TIME_DECAY_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS pid FROM (SELECT DISTINCT * FROM leads)
           WHERE {PURCHASE} AND amount IS NOT NULL AND visitor_id IS NOT NULL),
pairs AS (SELECT p.pid, p.lead_id, p.amount, s.visit_date, s.source, s.medium, s.campaign,
                 pow(0.5, date_diff('microsecond', s.visit_date, p.created_at)
                          / (7 * 86400 * 1e6)) AS w
          FROM p JOIN sessions AS s ON s.visitor_id = p.visitor_id AND s.visit_date <= p.created_at
          WHERE s.medium IS NOT NULL AND s.medium <> 'organic'),
k AS (SELECT *, sum(w) OVER (PARTITION BY pid) AS total FROM pairs)
SELECT CAST(visit_date AS DATE) AS visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign, sum(amount * w / total) AS credited_revenue,
       count(DISTINCT lead_id) AS purchases
FROM k GROUP BY 1, 2, 3, 4"""

LAST_PAID_CLICK_SQL = "WITH " + ATTR_CTE + "\nSELECT * FROM attr"

FIRST_PAID_CLICK_SQL = ("WITH " + attribution_cte("fpc", "visit_date ASC NULLS LAST")
                        + "\nSELECT * FROM fpc")

TOP_PAID_CLICKS_SQL = "WITH " + ATTR_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, *
FROM attr
WINDOW w AS (ORDER BY amount DESC NULLS LAST, visit_date ASC NULLS LAST,
             utm_source ASC NULLS LAST, utm_medium ASC NULLS LAST,
             utm_campaign ASC NULLS LAST, visitor_id ASC NULLS LAST)
QUALIFY rank <= 10"""

LEAD_TOUCH_ATTRIBUTION_SQL = f"""
WITH lead AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY visitor_id NULLS LAST,
            created_at NULLS LAST, amount NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM leads)) WHERE rn = 1
),
touch AS (
    SELECT * FROM (
        SELECT l.lead_id, s.visit_date, s.source, s.medium, s.campaign,
               row_number() OVER (PARTITION BY l.lead_id ORDER BY s.visit_date DESC NULLS LAST,
                   s.source ASC NULLS LAST, s.medium ASC NULLS LAST,
                   s.campaign ASC NULLS LAST) AS rn
        FROM lead AS l JOIN sessions AS s
          ON l.visitor_id = s.visitor_id AND s.visit_date <= l.created_at
        WHERE {PAID.replace('medium', 's.medium')}) WHERE rn = 1
)
SELECT l.lead_id, l.visitor_id, l.created_at, l.amount, {PURCHASE_FLAG} AS is_purchase,
       t.visit_date, t.source AS utm_source, t.medium AS utm_medium, t.campaign AS utm_campaign
FROM lead AS l LEFT JOIN touch AS t ON l.lead_id = t.lead_id"""
