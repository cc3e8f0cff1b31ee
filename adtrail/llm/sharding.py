"""Split a table into shards of near-equal bytes along sampled range boundaries.

Rows are ordered by a hash of their text, so equal texts lie together.  A sample that
draws rows in proportion to their size gives quantile boundaries for many small ranges;
their exact sizes then place every range, and every row in it, on one line of bytes,
which is cut into equal shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.tables import sized
from adtrail.operators.joins import join_null_safe
from adtrail.session import materialize

# The low bits of the order key come from the document id: they split a very large
# group of equal texts, while the high bits keep smaller groups together.
_ID_BITS = 20
SAMPLES_PER_RANGE = 16


def _boundaries(rows: DataFrame, n_ranges: int) -> np.ndarray:
    """Quantiles of a size-weighted sample of keys: about ``n_ranges``, at most ``16 n`` keys read.

    A text that spans several boundaries keeps them; any other boundary moves to the
    start of its text, so that the text stays in one range.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    rate = n_ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.xxhash64("order_key", "nth", F.lit(5)).cast("double") / 2.0**64 + 0.5
    keys = np.array([r[0] for r in rows.where(chance < F.col("size") * rate)
                     .select("order_key").collect()], np.int64)
    keys.sort()
    cuts = np.unique(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
    _, text, spanned = np.unique(cuts >> _ID_BITS, return_inverse=True, return_counts=True)
    return np.unique(np.where(spanned[text] > 1, cuts, cuts >> _ID_BITS << _ID_BITS))


def shard_by_size(docs: DataFrame, n_shards: int = 8, n_ranges: int | None = None) -> DataFrame:
    """Return each row of ``docs`` (doc_id, text) with its shard and its place in it.

    Columns: doc_id, size (UTF-8 bytes plus 1; a null text counts as empty), text_crc32,
    shard (0 to ``n_shards - 1``), slot (0, 1, ... without gaps in each shard), row_key
    (hash of doc_id and text, by which a caller joins shards to its rows).

    Shard sizes differ by about one document or one small group of equal texts: a group
    of up to 1% of a shard stays whole, a larger one is split.  Repeated rows are rows of
    their own; an empty table gives an empty result.  ``n_ranges`` grows with the row
    count when not given, so that a range always fits a task.
    """
    text = F.coalesce("text", F.lit(""))
    text_hash = F.xxhash64(text)
    order = (F.shiftleft(F.shiftright(text_hash, _ID_BITS), _ID_BITS)
             .bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), order.alias("order_key"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.monotonically_increasing_id().alias("nth")))
    count = rows.count()
    n_ranges = n_ranges or max(32 * n_shards, count // 50_000)
    cuts = _boundaries(rows, n_ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys, "right").astype(np.int32))

    ranged = rows.withColumn("range", range_of("order_key"))
    # A range of very many rows is parted by text.  A text with very many rows itself is
    # parted by row number, beside the others (``alone``).
    most = max(1000, 4 * count // n_ranges)
    text_key = F.shiftright("order_key", _ID_BITS)
    ranged = ranged.withColumn("text_key", text_key)
    counts = materialize(ranged.groupBy("range").agg(F.count("*").alias("in_range")))
    ranged = ranged.join(sized(counts), "range")
    crowds = materialize(ranged.where(F.col("in_range") > most).groupBy("range", "text_key").agg(
        F.count("*").alias("alike")).where(F.col("alike") > most))
    ranged = ranged.join(sized(crowds), ["range", "text_key"], "left")
    alone = F.col("alike").isNotNull()
    ranged = ranged.withColumns({
        "alone": F.when(alone, F.col("text_key")),
        "part": F.when(alone, F.pmod("nth", F.ceil(F.col("alike") / most))).otherwise(
            F.pmod(F.xxhash64("text_key"), F.ceil(F.col("in_range") / most)))})
    place = ["range", "alone", "part"]
    line, crowd = Window.orderBy(*place), Window.partitionBy("range", "alone")
    blocks = ranged.groupBy(*place).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    blocks = blocks.select(
        *place, "bytes", (F.sum("bytes").over(line) - F.col("bytes")).alias("bytes_before"),
        (F.sum("n").over(line) - F.col("n")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(1))).alias("total"))
    blocks = materialize(blocks.withColumns({
        "crowd_at": F.min("bytes_before").over(crowd), "crowd_size": F.sum("bytes").over(crowd)}))
    placed = join_null_safe(ranged, sized(blocks, 96), place)
    by_key = Window.partitionBy(*place).orderBy("order_key", "row_key", "nth")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_text = Window.partitionBy(*place, "text_key")
    placed = placed.withColumns({
        "at": F.col("bytes_before") + F.sum("size").over(upto) - F.col("size"),
        "rank": F.col("rows_before") + F.row_number().over(by_key) - 1})
    crowded = F.col("alone").isNotNull()
    placed = placed.withColumns({
        "group_at": F.when(crowded, F.col("crowd_at")).otherwise(F.min("at").over(same_text)),
        "group_size": F.when(crowded, F.col("crowd_size")).otherwise(F.sum("size").over(same_text))})
    # A document, or a small group as one, goes where its middle lies.
    width = F.col("total") / n_shards
    whole = F.col("group_size") <= width / 100
    middle = F.when(whole, F.col("group_at") + F.col("group_size") / 2).otherwise(
        F.col("at") + F.col("size") / 2)
    sharded = materialize(placed.select(
        "doc_id", "size", "text_crc32", "row_key", "rank",
        F.least(F.floor(middle / width), F.lit(n_shards - 1)).cast("int").alias("shard")))
    first = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("rank") - F.col("first_rank")).alias("slot"), "row_key")
