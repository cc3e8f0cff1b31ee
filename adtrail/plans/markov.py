"""Markov-chain channel attribution by removal effect.

Each visitor's touches, ordered by time (ties by channel label), form a path
``start -> c1 -> c2 -> ... -> conversion | null``.  A buyer's path ends in conversion
at their first purchase: later visits earn nothing, and a purchase before any visit
gives no path.  A channel is the visit's source for paid visits,
'organic' for organic ones and 'none' when the medium is NULL; visits without
a time are left out because their place in the path is unknown.  Repeated
consecutive touches of one channel are one step: a self-loop never changes
where a chain is absorbed.

The removal effect of a channel is the relative drop in the probability of
reaching conversion from start when every transition into that channel leads
to null instead: the share of conversions whose path touches it.  Purchases and revenue are credited to channels in
proportion to their removal effects.

Plan shape: consecutive-touch transitions are found inside each
(visitor, day) with a window over that day's distinct instants, and across
days with a window over the visitor's per-day first and last touches, so no
task ever holds a visitor's whole history.  Only the transition counts -- one row
per pair of channels that follow each other -- reach the Spark driver, where one
matrix inversion gives all removal effects.  Its memory grows with the square of the
number of distinct source tags: 5,000 of them take about half a gigabyte.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.expressions import is_organic, is_paid, is_purchase
from adtrail.session import materialize

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"
RESULT = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("transitions_in", T.LongType()),
    T.StructField("removal_effect", T.DoubleType()),
    T.StructField("attributed_purchases", T.DoubleType()),
    T.StructField("attributed_revenue", T.DoubleType()),
])


def touch_label(source="source", medium="medium") -> F.Column:
    return (F.when(is_paid(medium), F.coalesce(F.col(source), F.lit("(no source)")))
            .when(is_organic(medium), F.lit("organic")).otherwise(F.lit("none")))


def path_touches(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct touches (visitor_id, t, label, d) up to the first purchase, and ``buyer``."""
    bought = leads.where(F.col("visitor_id").isNotNull() & is_purchase()).groupBy(
        "visitor_id").agg(F.min("created_at").alias("_bought")).where(F.col("_bought").isNotNull())
    touches = sessions.where(
        F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visitor_id", F.col("visit_date").alias("t"), touch_label().alias("label"),
        F.col("visit_date").cast("date").alias("d")).distinct()
    buyer = F.col("_bought").isNotNull()
    return touches.join(bought, "visitor_id", "left").where(
        ~buyer | (F.col("t") <= F.col("_bought"))).select(*touches.columns, buyer.alias("buyer"))


def transition_counts(touches: DataFrame) -> DataFrame:
    """Counts of transitions (src, dst) between distinct consecutive states of all paths."""
    w_day = Window.partitionBy("visitor_id", "d").orderBy("t", "label")
    within = touches.withColumn("prev", F.lag("label").over(w_day)).where(
        F.col("prev").isNotNull()).select(F.col("prev").alias("src"), F.col("label").alias("dst"))

    days = touches.groupBy("visitor_id", "d").agg(
        F.min(F.struct("t", "label")).alias("_first"), F.max(F.struct("t", "label")).alias("_last"),
        F.max("buyer").alias("buyer"))
    w_days = Window.partitionBy("visitor_id").orderBy("d")
    across = days.withColumn("prev", F.lag("_last.label").over(w_days)).where(
        F.col("prev").isNotNull()).select(F.col("prev").alias("src"),
                                          F.col("_first.label").alias("dst"))

    ends = days.groupBy("visitor_id").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"),
        F.max("buyer").alias("_buyer"))
    starts = ends.select(F.lit(START).alias("src"), F.col("_start.label").alias("dst"))
    finals = ends.select(F.col("_end.label").alias("src"),
                         F.when(F.col("_buyer"), F.lit(CONVERSION)).otherwise(F.lit(NULL))
                         .alias("dst"))
    steps = within.unionByName(across).unionByName(starts).unionByName(finals)
    return steps.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """Each channel's share of the conversions: those whose path touches it.

    With N the expected visits between states, a path from start touches channel c with
    probability N[start, c] / N[c, c] and then converts with c's own probability.
    """
    states = sorted({s for s, _ in counts} | {START})
    index = {s: i for i, s in enumerate(states)}
    steps, converts, totals = np.zeros((len(states),) * 2), np.zeros(len(states)), Counter()
    for (s, _), c in counts.items():
        totals[s] += c
    for (s, d), c in counts.items():
        if d == CONVERSION:
            converts[index[s]] = c / totals[s]
        elif d in index:
            steps[index[s], index[d]] = c / totals[s]
    visits = np.linalg.inv(np.eye(len(states)) - steps)
    chance = visits @ converts
    start = index[START]
    touched = visits[start] / visits.diagonal() * chance
    return {s: float(touched[i] / chance[start]) if chance[start] > 0 else 0.0
            for s, i in index.items() if s != START}


def markov_channel_attribution(spark: SparkSession, sessions: DataFrame,
                               leads: DataFrame) -> DataFrame:
    """Per channel: transitions into it, removal effect and credited purchases and revenue."""
    touches = materialize(path_touches(sessions, leads))
    counts = {(r.src, r.dst): r.n for r in transition_counts(touches).collect()}
    purchases = leads.where(F.col("visitor_id").isNotNull() & is_purchase()
                            & F.col("lead_id").isNotNull()).select(
        "visitor_id", "lead_id", "amount").distinct()
    converted = purchases.join(touches.where("buyer").select("visitor_id").distinct(),
                               "visitor_id", "left_semi") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue")).first()
    effects = removal_effects(counts)
    channels = sorted(effects)
    total = sum(effects.values())
    into = Counter()
    for (_, channel), n in counts.items():
        into[channel] += n
    rows = [(c, into[c], effects[c],
             (effects[c] / total * converted.n) if total > 0 else 0.0,
             (effects[c] / total * float(converted.revenue or 0)) if total > 0 else 0.0)
            for c in channels]
    return spark.createDataFrame(rows, RESULT)
