"""Group documents whose word-shingle sets are similar, found by PartEnum signatures.

Two sets of at most ``r`` shingles with Jaccard similarity ``j`` differ in at most
``k = 2 r (1 - j) / (1 + j)`` shingles.  Cut the shingle domain into (k + 1) / 2 parts:
one part holds at most one difference.  Cut each part again: leaving out one piece at a
time, one of the remainders is equal in both sets.  Its hash is a signature they share,
so no similar pair is missed.  Candidates are then compared exactly.

Texts that merely quote the same passage may share a signature too.  In a large collection
such candidates chain up into one group.  Large groups are therefore split first, by counts
of shingles that are far shorter than the texts and can't tell similar sets apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing
from adtrail.llm.graph import Forest, connected_components
from adtrail.llm.tables import sized
from adtrail.session import materialize

PIECES = 5
# Width of a size band: the largest set is this many times the smallest.
BAND = 1.15
# Text that a worker looks at in one go: its signatures take many times as much room.
CHUNK_BYTES = 1 << 18
# Shingles that one comparison task holds at most, for two blocks of a group.
BLOCK_SHINGLES = 1_500_000
# Shingles for each part of the range of signatures; a task looks through one at a time.
PART_SHINGLES = 500_000
# Bytes of a signature that are sent to its part.  Within one part these tell all but a few
# signatures apart; texts that meet by chance are compared like any candidates.
SENT_BYTES = 5
# Counts in an outline, and outlines that one task compares at most, for two blocks of a group.
COUNTS = 128
BLOCK_OUTLINES = 16_000
# Linked nodes that a task gathers before it hands on their links.
GATHERED_NODES = 2_000_000


def size_bands(percent: int, largest: int) -> list[int]:
    """Smallest sizes of the bands, from the least at which two different sets can link."""
    bands = [max(1, -(-percent // (100 - percent)) if percent < 100 else largest + 1)]
    while bands[-1] <= largest:
        bands.append(max(bands[-1] + 1, int(bands[-1] * BAND)))
    return bands


def _family(owner: np.ndarray, values: np.ndarray, n_texts: int, parts: np.ndarray,
            spare: np.ndarray, salt: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (text number, hash) for sets cut into ``parts`` parts; 0 parts: none."""
    first = np.cumsum(parts * PIECES) - parts * PIECES
    scrambled = hashing.mix(values + np.uint64(seed * 2 + 1))
    high, low = scrambled >> np.uint64(32), scrambled & np.uint64(0xFFFFFFFF)
    part = (high * parts[owner].astype(np.uint64)) >> np.uint64(32)
    slot = first[owner] + (part * np.uint64(PIECES) + low % np.uint64(PIECES)).astype(np.int64)
    used = parts[owner] > 0
    slot, values = slot[used], values[used]
    n = int(parts.sum()) * PIECES
    # Sums of 32-bit halves stay exact in double precision.
    halves = [np.bincount(slot, weights=half.astype(np.float64), minlength=n).reshape(-1, PIECES)
              for half in (values >> np.uint64(32), values & np.uint64(0xFFFFFFFF))]
    counts = np.bincount(slot, minlength=n).reshape(-1, PIECES)
    left = [(x.sum(1, keepdims=True) - x).ravel() for x in (*halves, counts)]
    text = np.repeat(np.arange(n_texts), parts * PIECES)
    place = (np.arange(n) - first[text]).astype(np.uint64)
    signature = hashing.mix(left[0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                            + left[1].astype(np.uint64)
                            + hashing.mix(salt[text] + place * np.uint64(977) + np.uint64(seed)))
    empty = left[2] == 0
    if seed > 8:
        return text, signature
    # An empty remainder says nothing and is dropped.  A similar pair agrees on one part
    # more than there are spare ones: if all of these are empty, both sets have too many
    # empty parts, and both get signatures from another way to cut the domain.
    hollow = np.bincount(text[::PIECES][empty.reshape(-1, PIECES).any(1)], minlength=n_texts)
    again = hollow > spare
    found = [(text[~empty], signature[~empty])]
    if again.any():
        keep = again[owner[used]]
        found.append(_family(owner[used][keep], values[keep], n_texts, np.where(again, parts, 0),
                             spare, salt, seed + 1))
    return tuple(np.concatenate(x) for x in zip(*found))


def signatures(owner: np.ndarray, values: np.ndarray, n_texts: int,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of each text's distinct ``values``, sorted by text number."""
    sizes = np.bincount(owner, minlength=n_texts)
    bands = np.array(size_bands(percent, int(sizes.max(initial=0)) * 100 // percent + 1))
    own = np.searchsorted(bands, sizes, "right") - 1
    # More than the expected share of parts in which one piece has all values of a set.
    hollow = 2.5 * PIECES * np.exp(-(1 - 1 / PIECES) * (100 + percent) / (100 - percent) / BAND)
    # A set has signatures for its own band and for each that a larger similar set may be in.
    reach = np.searchsorted(bands, sizes * 100 // percent, "right") - 1
    found = []
    for step in range(int((reach - own).max(initial=0)) + 1):
        band = own + step
        takes = (own >= 0) & (band <= reach)
        top = bands[np.minimum(band + 1, len(bands) - 1)] - 1
        differences = 2 * top * (100 - percent) // (100 + percent)
        least_parts = differences // 2 + 1
        spare = 1 + np.ceil(least_parts * hollow).astype(np.int64)
        parts = np.where(takes & (differences > 0), least_parts + spare, 0)
        salt = hashing.mix(band.astype(np.uint64) + np.uint64(11))
        found.append(_family(owner, values, n_texts, parts, spare, salt, 1))
    text, signature = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    return text[order], signature[order]


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    owner, words = hashing.word_hashes(texts)
    return hashing.distinct_per_text(*hashing.shingles(owner, words, len(texts), width), len(texts))


def _nodes(owner: np.ndarray, values: np.ndarray, n_texts: int) -> pa.Array:
    """One number for each text's set, equal for equal sets; null for an empty set."""
    sizes = np.bincount(owner, minlength=n_texts)
    total = np.zeros(n_texts, np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        total[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled])
    return pa.array(hashing.mix(total + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)


def _outlines(owner: np.ndarray, values: np.ndarray, n_texts: int) -> pa.Array:
    """For each text's set its size and how many of its values fall in each of some bins."""
    cell = owner * COUNTS + (hashing.mix(values) % np.uint64(COUNTS)).astype(np.int64)
    counts = np.bincount(cell, minlength=n_texts * COUNTS).reshape(-1, COUNTS)
    sizes = counts.sum(1).astype("<i8")
    small = np.minimum(counts, 255).astype(np.uint8)
    return pa.array([a.tobytes() + b.tobytes() for a, b in zip(sizes, small)], pa.binary())


def _close_outlines(outlines: list[bytes], percent: int) -> np.ndarray:
    """A label for each outline, shared by those whose sets may be similar or linked by such.

    Counts of two sets differ by no more than the sets do, so no similar pair is parted.
    """
    table = np.frombuffer(b"".join(outlines), np.uint8).reshape(-1, 8 + COUNTS)
    sizes = table[:, :8].copy().view("<i8").ravel()
    order = np.argsort(sizes, kind="stable")
    sizes, counts = sizes[order], table[order, 8:]
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    labels = np.arange(len(sizes))
    for k, end in enumerate(ends.tolist()):
        others = counts[k + 1:end]
        apart = (np.maximum(others, counts[k]) - np.minimum(others, counts[k])).sum(
            1, dtype=np.uint16)
        near = np.flatnonzero(apart * np.int64(100 + percent)
                              <= (sizes[k + 1:end] + sizes[k]) * (100 - percent))
        found = np.unique(np.append(labels[k + 1 + near], labels[k]))
        if len(found) > 1:
            labels[np.isin(labels, found)] = found[0]
    result = np.empty_like(labels)
    result[order] = order[labels]
    return result


def _side_by_side(rows: DataFrame, content: str) -> DataFrame:
    """Rows (task, node, ``content``) in which any two nodes of a group share a task.

    ``rows`` also has the group and the number of blocks that it is cut into.
    """
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.col("blocks") - 1)))
            .withColumn("task", F.struct("group", F.least("block", "other").alias("low"),
                                         F.greatest("block", "other").alias("high")))
            .select(F.xxhash64("task").alias("task"), "node", content)
            .repartition("task").sortWithinPartitions("task"))


def _in_blocks(nodes: DataFrame, amount: Column, limit: int) -> DataFrame:
    """Add to each node the number of blocks its group needs so that two hold ``limit``."""
    weights = nodes.groupBy("group").agg(F.ceil(F.sum(amount) / (limit // 2)).alias("blocks"))
    return nodes.join(weights, "group").withColumn(
        "blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set, shared by those that similar sets connect.

    A set is compared with all others at once.  Once every set outside the largest group
    has been, no link is left to find, so a tight group costs few comparisons.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, word, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    owners = owner[np.argsort(word, kind="stable")]
    first = np.cumsum(shared) - shared
    weight = np.add.reduceat(shared[word], starts)
    central = np.argsort(-weight / sizes, kind="stable")
    labels, waiting = np.arange(n), np.ones(n, bool)
    while True:
        largest = np.bincount(labels).argmax()
        rest = central[waiting[central] & (labels[central] != largest)]
        if waiting.all():
            rest = central
        if not len(rest):
            return labels
        k = rest[0]
        waiting[k] = False
        own = word[starts[k]:starts[k] + sizes[k]]
        counts = shared[own]
        at = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(weight[k])
        common = np.bincount(owners[at], minlength=n)
        near = labels[common * 100 >= percent * (sizes + sizes[k] - common)]
        if len(near) > 1:
            labels[np.isin(labels, near)] = near.min()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have ``percent``% in common.

    ``docs`` has doc_id and text.  Words are runs without ASCII white space, A-Z in lower
    case.  Returns one row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable by links), first (true for one row of each component) and row_key
    (hash of doc_id and text).  A text shorter than a shingle is one shingle; a null,
    empty or wordless text has none and links with nothing.  Repeated rows link.

    Equal sets are one node, so groups of exact copies cost nothing.  A group of candidates
    too large for a task is compared block by block; no pair of it is left out.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches, limit=CHUNK_BYTES):
            n = part.num_rows
            owner, values = _sets(part.column("text"), width)
            sizes = np.bincount(owner, minlength=n)
            yield pa.record_batch([
                part.column("doc_id"), part.column("row_key"),
                pa.array(np.bincount(owner, minlength=n)), _nodes(owner, values, n)],
                names=["doc_id", "row_key", "n_shingles", "node"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.xxhash64("doc_id", "text").alias("row_key"))
    summary = materialize(keyed.mapInArrow(
        summarize, "doc_id long, row_key long, n_shingles long, node long"))

    n_parts = (summary.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES + 8

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Signatures and nodes by the part of the hash range they fall in."""
        for part in hashing.chunks(batches, limit=CHUNK_BYTES):
            n = part.num_rows
            owner, values = _sets(part.column("text"), width)
            node = np.asarray(_nodes(owner, values, n).fill_null(0))
            once = np.zeros(n, bool)
            once[np.unique(node, return_index=True)[1]] = True
            text, signature = signatures(owner[once[owner]], values[once[owner]], n, percent)
            number = ((signature >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(int)
            order = np.argsort(number, kind="stable")
            filled, cuts = np.unique(number[order], return_index=True)
            yield pa.record_batch([
                pa.array(filled.astype(np.int32)),
                *(pa.array([x.tobytes() for x in np.split(column[order], cuts[1:])][:len(filled)],
                           pa.binary()) for column in (_low_bytes(signature), node[text]))],
                names=["part", "signatures", "nodes"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between nodes that share a signature, at most one from each node."""
        forest = Forest()
        for signature, node in _parts(batches):
            # In one order under all signatures, a group's nodes give the same pairs each time.
            order = np.lexsort((node, signature))
            signature, node = signature[order], node[order]
            same = (signature[1:] == signature[:-1]) & (node[1:] != node[:-1])
            pairs = np.unique(np.stack([node[:-1][same], node[1:][same]], 1), axis=0)
            del signature, node, order, same
            for a, b in pairs.tolist():
                forest.union(a, b)
            if len(forest.parent) > GATHERED_NODES:
                yield forest.links()
                forest = Forest()
        yield forest.links()

    packed = keyed.select("text").mapInArrow(pack, "part int, signatures binary, nodes binary")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = materialize(connected_components(
        packed.repartition(tasks, "part").sortWithinPartitions("part").mapInArrow(
            neighbours, "a long, b long"), contract=False))

    # One document stands for each node; groups are cut into blocks by their shingles.
    nodes = summary.join(sized(groups), "node").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("component").alias("group"),
        F.first("n_shingles").alias("n_shingles"))
    nodes = materialize(_in_blocks(nodes, F.col("n_shingles"), BLOCK_SHINGLES))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches, limit=CHUNK_BYTES):
            owner, values = _sets(part.column("text"), width)
            yield pa.record_batch([*(part.column(c) for c in ("group", "blocks", "node")),
                                   _outlines(owner, values, part.num_rows)],
                                  names=["group", "blocks", "node", "outline"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, outlines in _tasks(batches):
            yield _joined(members, _close_outlines(outlines, percent))

    large = nodes.where("blocks > 1").drop("blocks")
    if not large.isEmpty():
        listed = materialize(_in_blocks(large, F.lit(1), BLOCK_OUTLINES))
        outlines = keyed.join(sized(listed), "row_key").mapInArrow(
            outline, "group long, blocks long, node long, outline binary").dropDuplicates(["node"])
        closer = materialize(connected_components(_side_by_side(outlines, "outline").mapInArrow(
            split, "a long, b long"), contract=False))
        regrouped = large.drop("group").join(sized(closer), "node").withColumnRenamed(
            "component", "group")
        nodes = materialize(nodes.where("blocks = 1").unionByName(
            _in_blocks(regrouped, F.col("n_shingles"), BLOCK_SHINGLES)))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches, limit=CHUNK_BYTES):
            owner, values = _sets(part.column("text"), width)
            cuts = np.searchsorted(owner, np.arange(1, part.num_rows))
            sets = pa.array([v.tobytes() for v in np.split(values, cuts)], pa.binary())
            yield pa.record_batch([*(part.column(c) for c in ("group", "blocks", "node")), sets],
                                  names=["group", "blocks", "node", "shingles"])

    members = (keyed.join(sized(nodes), "row_key").groupBy("node").agg(
        F.first("group").alias("group"), F.first("blocks").alias("blocks"),
        F.first("text").alias("text")))
    paired = _side_by_side(members.mapInArrow(
        to_sets, "group long, blocks long, node long, shingles binary"), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingles in _tasks(batches):
            labels = _links([np.frombuffer(s, np.uint64) for s in shingles], percent)
            yield _joined(nodes, labels)

    linked = connected_components(paired.mapInArrow(compare, "a long, b long"), contract=False)
    placed = summary.join(sized(materialize(linked)), "node", "left").withColumn(
        "root", F.coalesce("component", "node", F.xxhash64(F.lit("no words"), "doc_id", "row_key")))
    placed = materialize(placed.withColumn("nth", F.monotonically_increasing_id()))
    best = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"),
                                      F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "nth")
                                            ).alias("best"))
    return placed.join(best, "root").select(
        "doc_id", "n_shingles", "component_id", (F.col("nth") == F.col("best.nth")).alias("first"),
        "row_key")


def _joined(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Links (a, b) from each node to the one that its label names."""
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch([pa.array(nodes[joined]), pa.array(nodes[labels[joined]])],
                           names=["a", "b"])


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The nodes and sets of each task, from rows sorted by task; single sets are skipped."""
    task, nodes, sets = None, [], []
    for batch in batches:
        for key, node, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            if key != task:
                if len(nodes) > 1:
                    yield np.array(nodes), sets
                task, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(shingles)
    if len(nodes) > 1:
        yield np.array(nodes), sets


def _low_bytes(signature: np.ndarray) -> np.ndarray:
    """The low SENT_BYTES bytes of each signature, one row each."""
    return signature.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures and nodes of each part, from rows sorted by part."""
    def joined(held: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        sent, nodes = (np.frombuffer(b"".join(x), kind) for x, kind in
                       zip(zip(*held), (np.uint8, np.int64)))
        signature = np.zeros((len(nodes), 8), np.uint8)
        signature[:, :SENT_BYTES] = sent.reshape(-1, SENT_BYTES)
        return signature.view("<u8").ravel(), nodes

    part, held = None, []
    for batch in batches:
        for key, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            if key != part and held:
                yield joined(held)
                held = []
            part = key
            held.append(packed)
    if held:
        yield joined(held)
