"""Link embeddings of high cosine similarity through many one-dimensional projections.

Near vectors have near projections.  Random projections are cut into cells, and vectors
that share all cells of one group of projections meet in a task.  There, each vector is
the centre of a window on every further projection; pairs that fall into enough of each
other's windows are compared exactly.  The number of groups and the count of windows
follow from the recall asked for at the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.graph import Forest, connected_components
from adtrail.llm.tables import sized
from adtrail.session import materialize

WINDOWS = 12
CELL = 2.0
BUCKET_ROWS = 400
BLOCK_ROWS = 2000


def plan_search(n: int, threshold: float, recall: float) -> tuple[int, int, float, int]:
    """Projections per group, groups, half window and least count of shared windows.

    The distance of two unit vectors at the threshold is ``d``; their projections differ
    by a normal variable of that deviation, those of unrelated vectors by one of sqrt(2).
    """
    d = math.sqrt(2 - 2 * threshold)
    share = lambda s: 1 - min(0.9, s * math.sqrt(2 / math.pi) / CELL)
    depth = max(0, math.ceil(math.log(max(n, 1) / BUCKET_ROWS) / -math.log(share(math.sqrt(2)))))
    meet = share(d) ** depth
    groups = 1 if depth == 0 else math.ceil(math.log(1 - recall) / math.log(1 - meet))
    half = 2.6 * max(d, 1e-3)
    p = 2 * NormalDist().cdf(2.6) - 1
    at_least = lambda k: sum(math.comb(WINDOWS, j) * p**j * (1 - p) ** (WINDOWS - j)
                             for j in range(k, WINDOWS + 1))
    count = max(k for k in range(WINDOWS + 1) if at_least(k) >= 1 - (1 - recall) / 10)
    return depth, groups, half, count


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_embeddings(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995,
                    seed: int = 7) -> DataFrame:
    """Return each row of ``vectors`` (vec_id, embedding) with its links.

    Columns: vec_id, n_links (other rows with a cosine of ``threshold`` or more, in double
    precision), component_id (smallest vec_id reachable by links), kept (whether that is
    its own).  No pair below the threshold is linked; ``recall`` is the expected share of
    pairs at the threshold that are found, and nearer pairs are found more often.

    A vector that is null, empty, zero or has null or non-finite components links with
    nothing, as do vectors of different lengths.  Equal vectors are one node with a count,
    so groups of copies cost nothing; larger groups of near copies are compared in blocks.
    """
    fit = ("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND "
           "abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn(
        "node", F.when(F.expr(fit), F.xxhash64("embedding")))
    nodes = materialize(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")))
    depth, groups, half, least = plan_search(nodes.count(), threshold, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                units = _unit(part.column("embedding"))
                rng = np.random.default_rng(seed)
                marks = units @ rng.normal(size=(length, groups * depth + WINDOWS))
                shift = rng.random(groups * depth) * CELL
                cells = np.floor((marks[:, :groups * depth] + shift) / CELL).astype(np.int64)
                factor = rng.integers(1, 1 << 62, groups * depth, np.int64) | 1
                buckets = (cells * factor).reshape(len(units), groups, depth).sum(2) + length
                buckets = buckets * 1024 + np.arange(groups)
                listed = lambda x, kind: pa.ListArray.from_arrays(
                    np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel(), kind))
                yield pa.record_batch(
                    [part.column("node"), part.column("copies"), listed(buckets, pa.int64()),
                     listed(marks[:, groups * depth:], pa.float32()), listed(units, pa.float64())],
                    names=["node", "copies", "buckets", "marks", "unit"])

    placed = materialize(nodes.mapInArrow(
        place, "node long, copies long, buckets array<long>, marks array<float>, unit array<double>"))
    members = placed.select("node", F.posexplode("buckets").alias("group", "bucket"))
    sizes = materialize(members.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1"))
    # A pair of blocks meets in one task; a bucket of one block is one task.
    members = (placed.select("*", F.posexplode("buckets").alias("group", "bucket"))
               .join(sized(sizes), "bucket")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other"))
               .withColumn("high", F.greatest("block", "other"))
               .select(F.xxhash64("bucket", "low", "high").alias("task"), "group",
                       (F.col("block") > F.col("low")).alias("right"),
                       (F.col("low") < F.col("high")).alias("across"),
                       "node", "copies", "buckets", "marks", "unit")
               .repartition("task").sortWithinPartitions("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _tasks(batches):
            node, copies = (np.asarray(task.column(c)) for c in ("node", "copies"))
            group, right = task.column("group")[0].as_py(), np.asarray(task.column("right"))
            across = task.column("across")[0].as_py()
            table = lambda c: np.asarray(task.column(c).combine_chunks().flatten()).reshape(
                len(node), -1)
            buckets, marks, units = table("buckets"), table("marks"), table("unit")
            links, forest = np.zeros(len(node), np.int64), Forest()
            for start in range(0, len(node), 256):
                mine = slice(start, start + 256)
                shared = np.zeros((len(node[mine]), len(node)), np.uint8)
                for k in range(WINDOWS):
                    shared += np.abs(marks[mine, k, None] - marks[None, :, k]) <= half
                near = shared >= least
                near &= np.arange(len(node)) > np.arange(start, start + len(near))[:, None]
                if across:
                    near &= right[mine, None] != right
                a, b = np.nonzero(near)
                if len(a) > near.size // 20:
                    cosine = (units[mine] @ units.T)[a, b]
                else:
                    cosine = np.einsum("ij,ij->i", units[mine][a], units[b])
                a, b = a[cosine >= threshold] + start, b[cosine >= threshold]
                # A pair that meets in several groups counts in the first.
                new = ~(buckets[a, :group] == buckets[b, :group]).any(1)
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                for x, y in zip(node[a].tolist(), node[b].tolist()):
                    forest.union(x, y)
            used = np.flatnonzero(links)
            root = [forest.find(x) for x in node[used].tolist()]
            yield pa.record_batch([pa.array(node[used]), pa.array(root, pa.int64()),
                                   pa.array(links[used])], names=["node", "root", "links"])

    found = materialize(members.mapInArrow(compare, "node long, root long, links long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(links.join(connected_components(found.select("node", "root")), "node", "left"))
    counted = (rows.drop("embedding").join(sized(nodes.select("node", "copies")), "node", "left")
               .join(sized(linked), "node", "left")
               .withColumn("root", F.coalesce("component", "node", F.xxhash64(F.lit("-"), "vec_id"))))
    least_id = counted.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return counted.join(least_id, "root").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task, from batches sorted by task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch.column("task"))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and held[0].column("task")[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
