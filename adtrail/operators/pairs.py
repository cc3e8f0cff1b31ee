"""Count (earlier row, later row) pairs per key without forming the pairs.

A join of visits to purchases on the visitor with ``visit <= purchase``
multiplies a visitor's visits by their purchases; for a tracker fallback id
holding a tenth of all visits that product is enormous and lands in one task.
The count is split instead:

* pairs on different calendar days: both sides are counted per (key, day), and a
  running sum over a key's days gives, for each purchase day, the visits of all
  earlier days;
* pairs on the same day: per (key, timestamp) counts of both sides are merged
  in time order within (key, day), and a running sum of visits gives, for each
  purchase instant, the visits at or before it.

Both parts are partial aggregates followed by windows whose size per key is
bounded by the calendar, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_pairs_at_or_after(earlier: DataFrame, later: DataFrame, key: str,
                            earlier_time: str, later_time: str,
                            earlier_weight: str | None = None,
                            later_weight: str | None = None) -> DataFrame:
    """One row ``pairs``: pairs with equal non-NULL key and earlier_time <= later_time.

    A row with a weight column counts as that many identical rows, so inputs
    already reduced to (key, time, count) can be passed as they are.
    """
    def weight(c):
        return F.col(c).cast("long") if c else F.lit(1).cast("long")

    e = earlier.where(F.col(key).isNotNull() & F.col(earlier_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(earlier_time).alias("_t"), weight(earlier_weight).alias("_w"))
    lt = later.where(F.col(key).isNotNull() & F.col(later_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(later_time).alias("_t"), weight(later_weight).alias("_w"))

    e_at = e.groupBy("_k", "_t").agg(F.sum("_w").alias("_ec")).select(
        "_k", "_t", "_ec", F.lit(0).cast("long").alias("_lc"), F.lit(0).alias("_kind"))
    l_at = lt.groupBy("_k", "_t").agg(F.sum("_w").alias("_lc")).select(
        "_k", "_t", F.lit(0).cast("long").alias("_ec"), "_lc", F.lit(1).alias("_kind"))
    timeline = e_at.unionByName(l_at).withColumn("_d", F.col("_t").cast("date"))
    days = timeline.groupBy("_k", "_d").agg(F.sum("_ec").alias("_ec"), F.sum("_lc").alias("_lc"))
    before = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    across_days = days.withColumn("_cum", F.sum("_ec").over(before)).select(
        (F.col("_lc") * F.col("_cum")).alias("_pairs"))
    w = (Window.partitionBy("_k", "_d").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (timeline.withColumn("_cum", F.sum("_ec").over(w))
                .where(F.col("_kind") == 1)
                .select((F.col("_lc") * F.col("_cum")).alias("_pairs")))

    return across_days.unionByName(same_day).agg(
        F.coalesce(F.sum("_pairs"), F.lit(0).cast("long")).alias("pairs"))
