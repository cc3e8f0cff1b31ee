"""As-of lookup: for each left row, the latest right row of the same key at or before it.

A plain join on the key followed by "keep the latest" forms every (left, right)
pair of a key, which explodes for a tracker id with a tenth of all visits.
The lookup is split by calendar day instead:

* same day: both sides are merged in time order within (key, day); the last
  right row seen so far is carried forward onto each left instant;
* earlier days: of right rows, only the last of each (key, day) goes on; it is
  carried forward onto the left instants of the key's later days.

So right rows are moved once by key and day, and a busy key's rows are spread over
as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.ranking import Order, sort_columns


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_id: str,
                left_time: str, right_time: str, tie_order: list[Order],
                payload: list[str], tie_last: bool = False) -> DataFrame:
    """Return ``left_id``, ``matched_time`` and ``payload`` of the latest earlier right row.

    Right rows match on equal non-NULL ``key`` with ``right_time <= left_time``;
    among right rows at the latest instant, ``tie_order`` picks the first (or,
    with ``tie_last``, the last).  Left
    rows without a match get NULL payload.
    """
    hits = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_kind"), *payload)
    points = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_kind")).distinct()
    rows = hits.unionByName(points, allowMissingColumns=True).withColumn(
        "_day", F.unix_date(F.col("_t").cast("date")))

    # The row to pick comes last among those of its instant.
    ties = [*tie_order, *(Order.asc(p, nulls_last=False) for p in payload)]
    in_day = Window.partitionBy("_k", "_day").orderBy(
        "_t", "_kind", *sort_columns(ties, backwards=not tie_last))
    hit = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("_rt"), *payload))
    latest = rows.select(
        "_k", "_t", "_kind", "_day", F.lead("_kind").over(in_day).isNull().alias("_ends_day"),
        F.last(hit, ignorenulls=True).over(in_day.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("_same"))

    before = Window.partitionBy("_k").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    found = latest.where("_kind = 1 OR _ends_day").withColumn("_before", F.last(
        F.when(F.col("_ends_day"), F.col("_same")), ignorenulls=True).over(before)).where(
        "_kind = 1").select("_k", "_t", F.coalesce("_same", "_before").alias("_hit"))
    return (left.select(left_id, F.col(key).alias("_k"), F.col(left_time).alias("_t"))
            .join(found, ["_k", "_t"], "left")
            .select(left_id, F.col("_hit._rt").alias("matched_time"),
                    *[F.col(f"_hit.{p}").alias(p) for p in payload]))
