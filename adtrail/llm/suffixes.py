"""Remove every byte of a collection that lies in a long string occurring elsewhere.

Any ``length``-byte string chooses an anchor in itself: the first of its 64-byte pieces
with the least hash.  Equal strings choose the same one, so only suffixes that start at
anchors are sorted.  Tasks sort their suffixes into front-coded runs, cut them at common
splitters, and each range is merged by a loser tree that carries common prefixes along and
never compares them again.  Neighbours in the merged order show which anchors have equal
surroundings, and where a shared string may end between them; these few places are then
decided by the hashes of their windows.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing
from adtrail.llm.tables import sized
from adtrail.session import materialize

PIECE = 64
RUN_SUFFIXES = 50_000
RANGE_BYTES = 16 << 20


def _valid_windows(offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether the window that starts at each byte ends in the same text."""
    edge = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(edge, offsets[:-1], 1)
    np.add.at(edge, np.maximum(offsets[1:] - length + 1, offsets[:-1]), -1)
    return np.cumsum(edge[:-1]) > 0


def anchors(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor with the first and last start of the windows that choose it."""
    span = length - PIECE + 1
    n = len(data) - PIECE + 1
    if n < span:
        return (np.zeros(0, np.int64),) * 3
    starts = np.arange(n)
    value = hashing.range_hash(sums, starts, starts + PIECE)
    # The low bits hold the position, so that the first of equal pieces is least.
    bits = np.uint64(int(len(data)).bit_length())
    value = (value >> bits << bits) | starts.astype(np.uint64)
    padded = np.full(-(-n // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = value
    blocks = padded.reshape(-1, span)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = n - span + 1
    least = np.minimum(since[:count], upto[span - 1:span - 1 + count])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    begin = np.flatnonzero(_valid_windows(offsets, length)[:count])
    if not len(begin):
        return (np.zeros(0, np.int64),) * 3
    new = np.flatnonzero((np.diff(begin, prepend=-9) != 1) | (np.diff(anchor[begin], prepend=-9) != 0))
    return anchor[begin[new]], begin[new], begin[np.append(new[1:], len(begin)) - 1]


def _suffixes(texts: pa.Array, length: int) -> Iterator[tuple[bytes, int, int, int]]:
    """(suffix at the anchor and hash of what comes before, text number, first, last start)."""
    data, offsets = hashing.text_bytes(texts)
    sums = hashing.prefix_sums(data, hashing.BYTE_CODES)
    anchor, first, last = anchors(data, offsets, sums, length)
    before = hashing.mix(hashing.range_hash(sums, first, anchor) + (last - first).astype(np.uint64))
    owner = np.searchsorted(offsets, first, "right") - 1
    text, tags = data.tobytes(), before.tobytes()
    begin = first - offsets[owner]
    end = last + length
    for k, (a, z, o, f, g) in enumerate(zip(anchor.tolist(), end.tolist(), owner.tolist(),
                                            begin.tolist(), (last - first).tolist())):
        yield text[a:z] + tags[8 * k:8 * k + 8], o, f, f + g


def common_prefix(a: bytes, b: bytes, k: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, known to be ``k`` or more."""
    n = min(len(a), len(b))
    while k < n and a[k:k + 32] == b[k:k + 32]:
        k += 32
    while k < n and a[k] == b[k]:
        k += 1
    return min(k, n)


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the length each shares with the one before, and the rest of it."""
    shared, rest, last = [], [], b""
    for s in strings:
        k = common_prefix(last, s, 0)
        shared.append(k)
        rest.append(s[k:])
        last = s
    return shared, rest


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs with a loser tree; yields (run, common prefix, string) in order.

    Each run's head knows its common prefix with the last string that won over it.  The
    head with the longer one is smaller; only equal lengths need bytes compared, and then
    only from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [b""] * size
    known = [-1] * size  # -1: the run has ended
    feeds = [zip(*run) for run in runs]

    def advance(run: int) -> None:
        step = next(feeds[run], None) if run < len(feeds) else None
        if step is None:
            known[run], heads[run] = -1, b""
        else:
            known[run], heads[run] = step[0], heads[run][:step[0]] + step[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix becomes the one with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        k = common_prefix(x, y, known[a])
        if k == len(x) or (k < len(y) and x[k] < y[k]):
            known[b] = k
            return a, b
        known[a] = k
        return b, a

    losers = [0] * size
    for run in range(size):
        advance(run)
    level = list(range(size))
    at = size // 2
    while len(level) > 1:
        played = [play(level[k], level[k + 1]) for k in range(0, len(level), 2)]
        losers[at:at + len(played)] = [p[1] for p in played]
        level = [p[0] for p in played]
        at //= 2
    winner = level[0]
    while known[winner] >= 0:
        yield winner, known[winner], heads[winner]
        advance(winner)
        at = (winner + size) // 2
        while at:
            winner, losers[at] = play(winner, losers[at])
            at //= 2


def _pack_run(held: list[tuple[bytes, int, int, int]],
              splitters: list[tuple[bytes, int]]) -> pa.RecordBatch:
    """Suffixes (string, row key, first, last start) as a front-coded run for each range.

    Splitters are pairs of a string and a row key, so they part equal suffixes too.
    """
    held = sorted(held)
    cuts = [0, *(bisect_left(held, s) for s in splitters), len(held)]
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            strings, *places = (list(x) for x in zip(*held[a:b]))
            shared, rest = front_code(strings)
            packed = pa.compress(b"".join(rest), codec="zstd", asbytes=True)
            out.append((k, shared, [len(r) for r in rest], packed, *places))
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _RUN_TYPES)], names=_RUN_NAMES)


def _unpack(sizes: list[int], packed: bytes) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    rest = pa.decompress(packed, decompressed_size=ends[-1], codec="zstd", asbytes=True)
    return [rest[a:b] for a, b in zip([0, *ends], ends)]


def _join_ranges(keys: np.ndarray, first: np.ndarray, last: np.ndarray,
                 sure: bool) -> pa.RecordBatch:
    """Ranges of window starts by document as one row each."""
    order = np.lexsort((first, keys))
    keys, first, last = keys[order], first[order], last[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    cuts = np.flatnonzero(new)
    offsets = pa.array(np.append(cuts, len(keys)).astype(np.int32))
    return pa.record_batch([pa.array(keys[cuts]), pa.ListArray.from_arrays(offsets, pa.array(first)),
                            pa.ListArray.from_arrays(offsets, pa.array(last)),
                            pa.array(np.full(len(cuts), sure))],
                           names=["row_key", "first", "last", "sure"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Return ``docs`` (doc_id, text) without the bytes that long repeated strings cover.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the
    same or another document; all copies go.  Columns: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256 (of the remaining bytes) and spans (the removed runs
    as [start, end) byte pairs).  A null text counts as empty; matches never cross documents; repeated rows are copies of each other.

    Ranges of suffixes are cut by sampled splitters within groups of equal suffixes too,
    so a passage that most documents share is spread over tasks.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows, total = keyed.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_ranges = max(8, (total or 0) // RANGE_BYTES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            found = [(s, o) for s, o, *_ in _suffixes(part.column("text"), length)][::7]
            yield pa.record_batch([
                pa.array([s for s, _ in found], pa.binary()),
                part.column("row_key").take(pa.array([o for _, o in found], pa.int64()))],
                names=["suffix", "row_key"])

    share = min(1.0, 40.0 * n_ranges / max(rows, 1))
    chosen = F.xxhash64("row_key").cast("double") / 2.0**64 + 0.5 < share
    drawn = sorted((bytes(r[0]), r[1]) for r in keyed.where(chosen).select("row_key", "text").mapInArrow(
        sample, "suffix binary, row_key long").orderBy(F.xxhash64("suffix", "row_key")).limit(100 * n_ranges).collect())
    splitters = drawn[::max(1, len(drawn) // n_ranges)][1:]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, int, int, int]] = []
        for part in hashing.chunks(batches):
            keys = part.column("row_key").to_pylist()
            held.extend((s, keys[o], f, g) for s, o, f, g in _suffixes(part.column("text"), length))
            if len(held) >= RUN_SUFFIXES:
                yield _pack_run(held, splitters)
                held.clear()
        if held:
            yield _pack_run(held, splitters)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                ranges.setdefault(row[0], []).append(row[1:])
        for number in list(ranges):
            yield from _find_ranges(ranges.pop(number), length)

    runs = keyed.select("row_key", "text").mapInArrow(
        sort_runs, "part int, shared array<int>, sizes array<int>, rest binary, row_key array<long>, "
                   "first array<int>, last array<int>")
    found = materialize(runs.repartitionById(len(splitters) + 1, "part").mapInArrow(
        merge, "row_key long, first array<long>, last array<long>, sure boolean"))
    gathered = lambda rows: rows.groupBy("row_key").agg(
        F.flatten(F.collect_list("first")).alias("first"),
        F.flatten(F.collect_list("last")).alias("last"))
    open_places = materialize(gathered(found.where("NOT sure")))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            data, offsets = hashing.text_bytes(part.column("text"))
            sums = hashing.prefix_sums(data, hashing.BYTE_CODES)
            owner, start = _expand(part)
            at = offsets[owner] + start
            value = hashing.range_hash(sums, at, at + length)
            yield pa.record_batch([part.column("row_key").take(pa.array(owner)), pa.array(start),
                                   pa.array(value.view(np.int64))], names=["row_key", "start", "window"])

    windows = keyed.join(sized(open_places, "120 + 16 * size(first)"), "row_key").select(
        "row_key", "text", "first", "last").mapInArrow(
            fingerprints, "row_key long, start long, window long")

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose window the row before or after has too; a batch's last row waits."""
        held, seen = None, False
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch])
            window = np.asarray(rows.column("window"))
            same = window[1:] == window[:-1]
            repeated = np.append(same, False) | np.insert(same, 0, seen)
            yield from rows.slice(0, len(window) - 1).filter(
                pa.array(repeated[:-1])).select(["row_key", "start"]).to_batches()
            held, seen = rows.slice(len(window) - 1).combine_chunks().to_batches()[0], repeated[-1]
        if seen:
            yield held.select(["row_key", "start"])

    again = (windows.repartition("window").sortWithinPartitions("window")
             .mapInArrow(repeats, "row_key long, start long")
             .select("row_key", F.array("start").alias("first"), F.array("start").alias("last")))

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield from _merge_spans(part, length)

    covered = materialize(gathered(found.where("sure").drop("sure").union(again)).mapInArrow(
        join_spans, "row_key long, first array<long>, last array<long>"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            data, offsets = hashing.text_bytes(part.column("text"))
            owner, first, last = _ranges(part)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, offsets[owner] + first, 1)
            np.add.at(change, offsets[owner] + last + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            digests, spans = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8)))
                spans.append(edges.reshape(-1, 2).tolist())
                digests.append(hashlib.sha256(data[a:b][~own].tobytes()).hexdigest())
            removed = [sum(b - a for a, b in own) for own in spans]
            yield pa.record_batch([
                part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                pa.array([len(own) for own in spans], pa.int64()), pa.array(digests, pa.string()),
                pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return keyed.join(sized(covered, "120 + 16 * size(first)"), "row_key", "left").select(
        "doc_id", "text", "first", "last").mapInArrow(
            measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                     "spans array<array<long>>")


def _ranges(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first and last start of each range of window starts in a batch."""
    first, last = part.column("first"), part.column("last")
    counts = np.asarray(first.value_lengths().fill_null(0)).astype(np.int64)
    return (np.repeat(np.arange(len(counts)), counts),
            *(np.asarray(x.flatten()).astype(np.int64) for x in (first, last)))


def _merge_spans(part: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """The same covered bytes in as few ranges as possible: those that touch become one."""
    owner, first, last = _ranges(part)
    if len(owner):
        # Rows are laid end to end, far enough apart that none reaches into the next.
        base = owner * (int(last.max()) + length + 1)
        order = np.argsort(base + first, kind="stable")
        begin, reach = (base + first)[order], np.maximum.accumulate((base + last)[order])
        new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1] + length))
        ends = np.append(new[1:], len(begin)) - 1
        own = base[order][new]
        keys = np.asarray(part.column("row_key"))[owner[order][new]]
        yield _join_ranges(keys, begin[new] - own, reach[ends] - own, True).select(
            ["row_key", "first", "last"])


def _expand(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row number and place of every window start in a batch's ranges."""
    owner, first, last = _ranges(part)
    counts = last - first + 1
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(owner, counts), np.repeat(first, counts) + inner


def _find_ranges(runs: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    """Window starts that surely repeat, and those that may, from one range of suffixes."""
    sources, shared, sizes = [], [], []
    for run, k, string in merge_runs([(r[0], _unpack(r[1], r[2])) for r in runs]):
        sources.append(run)
        shared.append(k)
        sizes.append(len(string))
    source, shared, sizes = (np.array(x, np.int64) for x in (sources, shared, sizes))
    # A run's strings leave the merge in their order, so a stable sort lines up their places.
    order = np.argsort(source, kind="stable")
    key, first, last = (np.zeros(len(order), np.int64) for _ in range(3))
    for column, out in ((3, key), (4, first), (5, last)):
        out[order] = np.concatenate([np.asarray(r[column], np.int64) for r in runs])
    same = np.zeros(len(order), bool)
    same[1:] = (shared[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1])
    leader = np.flatnonzero(~same)
    members = np.diff(np.append(leader, len(order)))
    sure = np.repeat(members > 1, members)
    yield _join_ranges(key[sure], first[sure], last[sure], True)
    # One of each class of equal surroundings speaks for it.  Its neighbours' common prefix
    # bounds what it can share with any other class; at the range's ends that is unknown.
    before = shared[leader]
    before[0] = length
    longest = np.minimum(np.maximum(before, np.append(before[1:], length)), sizes[leader] - 8)
    upto = last[leader] - (sizes[leader] - 8 - longest)
    maybe = upto >= first[leader]
    yield _join_ranges(key[leader][maybe], first[leader][maybe], upto[maybe], False)


_RUN_NAMES = ["part", "shared", "sizes", "rest", "row_key", "first", "last"]
_RUN_TYPES = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()),
              pa.list_(pa.int32()), pa.list_(pa.int32())]
