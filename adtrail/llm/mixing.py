"""Mix sources to target shares by weighted sampling without replacement.

Each document draws the exponential key ``-ln(u) / quality``; taking the smallest
keys first is Efraimidis-Spirakis sampling, in which better documents tend to come
earlier.  A source whose target exceeds its size is first taken whole as often as
it fits, then the remainder is filled in key order up to the token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.tables import sized
from adtrail.operators.joins import join_null_safe
from adtrail.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def text_quality(text: Column) -> Column:
    """Share of letters and spaces in the text, between 0.05 and 1 (null or empty: 0.05)."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\x20\n]+", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - other / F.nullif(F.length(text), F.lit(0))),
                      F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Targets for ``sizes`` (source, source_size): weighted shares of the total size.

    Sources in code-point order, null last, take the ``weights`` in turn.  No target
    exceeds ``max_epochs`` times its source; the excess is shared out again by weight.
    Those capped are the sources with the least size per weight, so one running sum
    over the sources in that order finds them all.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"),
                             F.col("source").isNull(), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_epochs
    used = F.coalesce(F.sum("weight").over(before), F.lit(0))
    # What one unit of weight gets if exactly the sources before this one are capped.  The
    # first source that stays under its ceiling then has the highest, and the right, level.
    level = ((F.sum("source_size").over(everything) - capped)
             / (F.sum("weight").over(everything) - used))
    ceiling = F.col("source_size") * F.lit(float(max_epochs))
    open_level = F.when(level * F.col("weight") <= ceiling, level)
    return (weighted.withColumn("level", open_level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.coalesce(
                F.least(F.col("level") * F.col("weight"), ceiling), ceiling).alias("target")))


def number_copies(rows: DataFrame) -> DataFrame:
    """Number rows that share ``row_key`` from 0 in the new column ``copy``.

    ``task`` tells which task holds a row.  Copies are numbered within their tasks and
    shifted by what earlier tasks hold, so that no task meets all copies of a row.
    """
    by_key = Window.partitionBy("row_key")
    held = rows.groupBy("row_key", "task").agg(F.count("*").alias("n"))
    shifts = materialize(held.withColumns({
        "before": F.sum("n").over(by_key.orderBy("task")) - F.col("n"),
        "total": F.sum("n").over(by_key)}).where("total > 1").select("row_key", "task", "before"))
    if shifts.isEmpty():
        return rows.withColumn("copy", F.lit(0).cast("long"))
    within = F.row_number().over(Window.partitionBy("row_key", "task").orderBy("size")) - 1
    return rows.join(sized(shifts, 32), ["row_key", "task"], "left").withColumn(
        "copy", within + F.coalesce("before", F.lit(0)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """Return every row of ``docs`` (doc_id, text, source) with the words the mix takes of it.

    Columns: doc_id, source, size (words; null or empty text 0), source_size, target,
    taken (``size`` times the copies taken), copies, and row_key, the hash of doc_id,
    source and text by which a caller joins the decision to its rows.  Whole documents
    are taken; the one that crosses a budget is included if that comes nearer to it.

    Keys depend on id, source and text only, so reruns agree however the rows are dealt over
    tasks; identical rows draw different keys by their number among themselves.  A null source is a source of its
    own.  An empty table gives an empty result.

    A source may hold most of the rows, so it is never sorted whole: key ranges are
    summed first, and only the range in which the budget ends is ordered row by row.
    """
    row_key = F.xxhash64("doc_id", "source", "text")
    rows = materialize(docs.select(
        "doc_id", "source", row_key.alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_quality(F.col("text")).alias("quality"), F.spark_partition_id().alias("task")))
    rows = number_copies(rows)
    ranges = max(1024, int(rows.count() ** 0.5))
    # u lies in (0, 1]; exp(-key) = u ** (1 / quality) falls as the key grows.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key", "copy"), 11) + 1) / float(1 << 53)
    keyed = (rows.withColumn("key", -F.log(u) / F.col("quality"))
             .withColumn("key_range", F.floor((1 - F.exp(-F.col("key"))) * ranges)))
    in_range = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("source").orderBy("key_range")
    in_range = materialize(in_range.withColumn(
        "before", F.sum("range_size").over(upto) - F.col("range_size")))
    targets = source_targets(in_range.groupBy("source").agg(
        F.sum("range_size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    edge = (join_null_safe(in_range, plan.select("source", "budget"), ["source"])
            .where((F.col("before") < F.col("budget"))
                   & (F.col("before") + F.col("range_size") >= F.col("budget")))
            .groupBy("source").agg(F.min("key_range").alias("edge_range"),
                                   F.min("before").alias("edge_before")))
    plan = materialize(join_null_safe(plan, edge, ["source"], "left"))
    placed = join_null_safe(keyed, sized(plan), ["source"])
    inside = F.col("key_range") == F.col("edge_range")
    # Rows outside the edge range need no order; they take groups of their own.
    group = F.when(inside, -1).otherwise(F.pmod("row_key", F.lit(ranges)))
    running = Window.partitionBy("source", "group").orderBy("key", "row_key", "copy").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at = placed.where(inside).withColumn("group", group).withColumn(
        "upto", F.col("edge_before") + F.sum("size").over(running))
    drawn = at.withColumn("drawn", F.col("upto") - F.col("size") / 2 <= F.col("budget"))
    rest = placed.where(~F.coalesce(inside, F.lit(False))).withColumn(
        "drawn", F.coalesce(F.col("key_range") < F.col("edge_range"), F.lit(False)))
    columns = ["doc_id", "source", "size", "source_size", "target", "row_key", "epochs", "drawn"]
    copies = (F.col("epochs") + F.col("drawn").cast("long")).cast("long")
    return (drawn.select(columns).unionByName(rest.select(columns))
            .withColumn("copies", F.least(copies, F.lit(max_epochs).cast("long")))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "copies",
                    "row_key"))
