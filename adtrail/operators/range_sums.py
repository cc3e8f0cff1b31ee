"""Per-row sums over the same key's events at or before / at or after the row's time.

For every point (key, time) the operator adds up the weights of events with
the same key whose time is at or before (or at or after) the point's time.
As with pair counting, the sum is split by calendar day so that no window or
join ever holds one key's full history:

* other days: events are totalled per (key, day) and summed up along the key's days;
* same day: events and point instants of one (key, day) merged in time order
  with a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_sums(points: DataFrame, events: DataFrame, key: str, point_time: str,
               event_time: str, weight: str | list[str] | None, after: bool,
               out: str | list[str]) -> DataFrame:
    """Add column ``out`` to ``points``: summed event weights of the same non-NULL key.

    With lists of weights and names, all sums are made in one pass.  ``out`` must differ
    from the working columns ``_k``, ``_t`` and ``_d``.

    ``after`` True sums events at or after the point's time, False at or
    before it.  Points with a NULL key or time get 0.
    """
    outs = [out] if isinstance(out, str) else out
    weights = weight if isinstance(weight, list) else [weight]
    sums = [F.sum(F.col(w).cast("double") if w else F.lit(1.0)).alias(f"_w{i}")
            for i, w in enumerate(weights)]
    totals = [f"_w{i}" for i in range(len(weights))]
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).groupBy(
        F.col(key).alias("_k"), F.col(event_time).alias("_t")).agg(*sums)
    ev = ev.withColumn("_d", F.col("_t").cast("date"))

    pts = points.withColumn("_k", F.col(key)).withColumn("_t", F.col(point_time)) \
        .withColumn("_d", F.col(point_time).cast("date"))
    inst = pts.where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).select(
        "_k", "_d", "_t").distinct()
    timeline = ev.select("_k", "_d", "_t", *totals, F.lit(0).alias("_kind")).unionByName(
        inst.select("_k", "_d", "_t", *[F.lit(0.0).alias(w) for w in totals],
                    F.lit(1).alias("_kind")))
    days = timeline.groupBy("_k", "_d").agg(*[F.sum(w).alias(w) for w in totals],
                                            F.max("_kind").alias("_kind"))
    passed = (Window.partitionBy("_k").orderBy(F.desc("_d") if after else F.asc("_d"))
              .rowsBetween(Window.unboundedPreceding, -1))
    other = days.select("_k", "_d", "_kind", *[
        F.sum(w).over(passed).alias(f"_other{w}") for w in totals]).where(
        F.col("_kind") == 1).drop("_kind")
    order = [F.desc("_t") if after else F.asc("_t"), F.asc("_kind")]
    win = (Window.partitionBy("_k", "_d").orderBy(*order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = timeline.select("_k", "_d", "_t", "_kind", *[
        F.sum(w).over(win).alias(f"_same{w}") for w in totals]).where(
        F.col("_kind") == 1).drop("_kind")

    joined = pts.join(other, ["_k", "_d"], "left").join(same, ["_k", "_d", "_t"], "left")
    zero = F.lit(0.0)
    return joined.withColumns({name: F.coalesce(f"_other{w}", zero) + F.coalesce(f"_same{w}", zero)
                               for name, w in zip(outs, totals)}).drop(
        "_k", "_t", "_d", *[f"_{part}{w}" for part in ("other", "same") for w in totals])
