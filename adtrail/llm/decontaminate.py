"""Find passages of training documents that copy benchmark items, edited ones included.

Every word triple of an item is a seed.  Where a seed occurs in a document, Smith-Waterman
alignment compares the item with the words around the place, unless these have too few of
the item's words to reach the least score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing

SEED_WORDS = 3
# Pairs of a place in a document and a seed that are held at a time.
HITS = 1 << 21
# Benchmark text that one scan of the documents looks for; a larger benchmark takes more scans.
BLOCK_BYTES = 8 << 20
MATCH, OTHER = 2, -1
_UNIT = 1 << 32


def _grams(owner: np.ndarray, words: np.ndarray,
           size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position on, and whether they lie in one text."""
    n = max(0, len(words) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = hashing.mix(value + words[k:k + n])
    return value, owner[:n] == owner[size - 1:size - 1 + n]


class _Lookup:
    """Positions of values in a sorted table; a bit table turns most misses away at once."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.bits = np.zeros(1 << 20, bool)
        self.bits[table & np.uint64((1 << 20) - 1)] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the values found, and their rows in the table."""
        at = np.flatnonzero(self.bits[values & np.uint64((1 << 20) - 1)])
        row = np.minimum(np.searchsorted(self.table, values[at]), len(self.table) - 1)
        same = self.table[row] == values[at]
        return at[same], row[same]


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of ``item`` with each row of ``windows``: score, first word, end.

    A cell packs ``score * 2**32 - start``, so one maximum picks the best score and
    among equals the earliest start.
    """
    columns = np.arange(windows.shape[1], dtype=np.int64)
    fresh = np.broadcast_to(-(columns + 1), windows.shape)
    cells = fresh
    best = np.zeros(len(windows), np.int64)
    end = np.zeros(len(windows), np.int64)
    for word in item:
        before = np.concatenate([np.zeros((len(windows), 1), np.int64), cells[:, :-1]], 1)
        cells = np.maximum(before + np.where(windows == word, MATCH, OTHER) * _UNIT,
                           np.maximum(cells + OTHER * _UNIT, fresh))
        slope = columns * -OTHER * _UNIT
        cells = np.maximum(np.maximum.accumulate(cells + slope, 1) - slope, fresh)
        top = cells.argmax(1)
        value = cells[np.arange(len(cells)), top]
        end = np.where(value > best, top + 1, end)
        best = np.maximum(best, value)
    score = -(-best // _UNIT)
    return score, score * _UNIT - best, end


def _seeds(owner: np.ndarray, words: np.ndarray,
           lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the items' seeds, sorted, with their item and position.

    Seeds are all word triples, and the whole of an item that is shorter.
    """
    found = []
    for size in range(1, SEED_WORDS + 1):
        grams, inside = _grams(owner, words, size)
        if size < SEED_WORDS:
            inside &= lengths[owner[:len(grams)]] == size
        at = np.flatnonzero(inside)
        found.append((grams[at], owner[at], at - np.searchsorted(owner, owner[at])))
    seeds, item, at = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(seeds, kind="stable")
    return seeds[order], item[order], at[order]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return the benchmark items that documents contain, copied or edited.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  One row per document
    row and item: doc_id, item_id, score (alignment score over the score of an exact
    copy, at least ``min_score``), first_word and end_word (the passage's place among the
    document's words) and row_key (hash of doc_id and text).  Words are runs of letters
    and digits without case, so added marks don't hide a copy; in scripts without spaces
    each character is a word.  An edited copy is found if three words in a row are left
    anywhere in it, and an item under three words only where it stands unchanged.

    Null or empty texts on either side match nothing, as do items without a word.
    Repeated rows each get their rows.  An empty table gives an empty result.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = [_find_block(keyed, benchmark.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), min_score)
        for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _find_block(docs: DataFrame, benchmark: DataFrame, min_score: float) -> DataFrame:
    rows = benchmark.orderBy("item_id", "text").collect()
    owner, words = hashing.text_words(pa.array([r["text"] for r in rows], pa.string()))
    items = [words[owner == k] for k in range(len(rows))]
    ids = np.array([r["item_id"] for r in rows], object)
    lengths = np.bincount(owner, minlength=len(rows))
    seeds, seed_item, seed_at = _seeds(owner, words, lengths)
    # Words of the seeds that occur.
    sizes = np.unique(np.minimum(lengths[lengths > 0], SEED_WORDS)).tolist()
    columns = "doc_id long, item_id long, score double, first_word long, end_word long, row_key long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(seeds):
            return
        distinct, first, repeats = np.unique(seeds, return_index=True, return_counts=True)
        lookup = _Lookup(distinct)

        def windows(owner: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
            """Item, text and window of each hit.  Hits of one copy lie on nearly one
            diagonal; a window holds all near it."""
            n = repeats[row]
            seed = np.repeat(first[row], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(at, n)
            item = seed_item[seed]
            return np.unique(np.stack([item, owner[at], (at - seed_at[seed]) // lengths[item]]), axis=1)

        for part in hashing.chunks(batches):
            owner, words = hashing.text_words(part.column("text"))
            hits = []
            for size in sizes:
                values, whole = _grams(owner, words, size)
                at, row = lookup(values)
                hits.append((at[whole[at]], row[whole[at]]))
            at, row = (np.concatenate(x) for x in zip(*hits))
            # A seed may be in several items, so hits are paired with them bit by bit.
            cuts = np.flatnonzero(np.diff(np.cumsum(repeats[row]) // HITS)) + 1
            places = np.unique(np.concatenate([
                windows(owner, *hits) for hits in zip(np.split(at, cuts), np.split(row, cuts))], 1), axis=1)
            text_start = np.searchsorted(owner, np.arange(part.num_rows))
            text_end = np.searchsorted(owner, np.arange(part.num_rows), "right")
            leaks = []
            for k in np.unique(places[0]):
                _, text, window = places[:, places[0] == k]
                size = len(items[k])
                for begin in range(0, len(text), 512):
                    doc = text[begin:begin + 512]
                    start = window[begin:begin + 512, None] * size - size // 2
                    index = start + np.arange(3 * size)
                    inside = (index >= text_start[doc, None]) & (index < text_end[doc, None])
                    view = np.where(inside, words[np.clip(index, 0, len(words) - 1)], np.uint64(0))
                    able = np.isin(view, items[k]).sum(1) >= min_score * size
                    if not able.any():
                        continue
                    doc, start = doc[able], start[able]
                    score, first_word, end_word = align(items[k], view[able])
                    share = score / (MATCH * size)
                    shift = start[:, 0] - text_start[doc]
                    for j in np.flatnonzero(share >= min_score):
                        leaks.append((doc[j], k, -share[j], first_word[j] + shift[j],
                                      end_word[j] + shift[j]))
            best = {}
            for leak in sorted(leaks):
                best.setdefault(leak[:2], leak)
            if best:
                doc, item, score, start, end = (np.array(x) for x in zip(*best.values()))
                doc = pa.array(doc.astype(np.int64))
                yield pa.record_batch([
                    part.column("doc_id").take(doc).cast(pa.int64()),
                    pa.array(ids[item.astype(int)].tolist(), pa.int64()),
                    pa.array(-score.astype(float)), pa.array(start.astype(np.int64)),
                    pa.array(end.astype(np.int64)), part.column("row_key").take(doc)],
                    names=["doc_id", "item_id", "score", "first_word", "end_word", "row_key"])

    return docs.mapInArrow(search, columns)
