"""Remove runs of sentences that repeat anywhere in a collection, keeping the first copy.

Windows slide over the sentences of each document.  The hash of every window is joined
with all others; sentences covered by a window that isn't the first of its kind go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing
from adtrail.llm.tables import sized
from adtrail.session import materialize

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def sentence_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where sentences start: after a line feed, or after . ! ? followed by white space.

    Offsets of texts are starts too; the white space before a sentence belongs to the last.
    """
    space = hashing.SPACES[data]
    after = np.zeros(len(data) + 1, bool)
    ends = _ENDS[data]
    closes = ends & (np.append(space[1:], True) | (data == 10))
    # The next sentence begins at the first byte after the white space that follows.
    where = np.flatnonzero(closes)
    solid = np.append(np.flatnonzero(~space), len(data))
    after[solid[np.searchsorted(solid, where + 1)]] = True
    after[offsets] = True
    return np.flatnonzero(after[:len(data)])


# A sentence of this many words is a run by itself.
LONG_SENTENCE = 40


def _windows(texts: pa.Array, size: int, least_words: int):
    """Sentences (owner, first byte, end) and windows (first and last sentence, hash)."""
    data, offsets = hashing.text_bytes(texts)
    starts = sentence_bounds(data, offsets)
    ends = np.append(starts[1:], len(data))
    owner = np.searchsorted(offsets, starts, "right") - 1
    # Hash the words only, so that white space between sentences doesn't matter.
    word_owner, word_start, word_end = hashing.word_bounds(data, offsets, hashing.SPACES)
    hashes = hashing.range_hash(hashing.prefix_sums(data, hashing.LOWER_CODES), word_start, word_end)
    first = np.searchsorted(word_start, starts)
    last = np.searchsorted(word_start, ends)
    chain = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * hashing.powers(len(hashes) + 1)[0][:-1], out=chain[1:])
    # A window is the shortest run of at least ``size`` sentences and ``least_words`` words
    # from a sentence on, or up to one.  Both kinds together cover any repeated passage whole.
    each = np.arange(len(starts))
    stop = np.maximum(each + size, np.searchsorted(last, first + least_words) + 1)
    stop = np.where(last - first >= LONG_SENTENCE, each + 1, stop)
    fits = stop <= np.searchsorted(owner, owner, "right")
    begin = np.minimum(each + 1 - size, np.searchsorted(first, last - least_words, "right") - 1)
    reaches = begin >= np.searchsorted(owner, owner)
    begin, stop = np.unique(np.stack([np.append(each[fits], begin[reaches]),
                                      np.append(stop[fits], each[reaches] + 1)]), axis=1)
    # A run from a wordless sentence has the words of the one after it.
    worded = last[begin] > first[begin]
    begin, stop = begin[worded], stop[worded]
    value = hashing.range_hash(chain, first[begin], last[stop - 1])
    return (data, owner, starts, ends), (begin, stop, value)


def remove_repeated_spans(docs: DataFrame, size: int = 2, least_words: int = 20) -> DataFrame:
    """Return ``docs`` (doc_id, text) without sentence runs that an earlier place has.

    Columns: doc_id, text (what is left), n_sentences, n_removed, removed (the runs taken
    out, as [first sentence, end) pairs).  A run has at least ``size`` sentences and
    ``least_words`` words, or is one very long sentence; short common lines stay.  The document with the smallest
    doc_id keeps a run (null ids come last), at its first place in it.  Rows that share a
    doc_id count as one document and aren't compared with each other.  A null text stays
    null and an empty one empty; a document shorter than a run stays as it is.

    Only hashes are shuffled, and the first owner of each is aggregated before the
    shuffle, so a passage that most documents have is no burden.
    """
    last = F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "place", F.coalesce("doc_id", last))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            (_, owner, _, _), (begin, _, value) = _windows(part.column("text"), size, least_words)
            counts = np.bincount(owner[begin], minlength=part.num_rows)
            text, value = hashing.distinct_per_text(owner[begin], value, len(counts))
            yield pa.record_batch([part.column("place").take(pa.array(text)),
                                   pa.array(value.view(np.int64))], names=["place", "span"])

    found = keyed.mapInArrow(spans, "place long, span long")
    repeated = materialize(found.groupBy("span").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first < last").select("span", "first"))
    lost = materialize(found.join(sized(repeated, 24), "span").where("place > first")
                       .groupBy("place").agg(F.collect_set("span").alias("lost")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches):
            (data, owner, starts, ends), (begin, stop, value) = _windows(
                part.column("text"), size, least_words)
            text = owner[begin]
            order = np.lexsort((begin, value, text))
            again = np.zeros(len(begin), bool)
            again[order[1:]] = ((value[order[1:]] == value[order[:-1]])
                                & (text[order[1:]] == text[order[:-1]]))
            first = np.searchsorted(text, np.arange(part.num_rows + 1))
            for k, spans_lost in enumerate(part.column("lost").to_pylist()):
                if spans_lost:
                    own = slice(first[k], first[k + 1])
                    again[own] |= np.isin(value[own].view(np.int64), spans_lost)
            # Sentences inside any removed window: +1 where one starts, -1 where it ends.
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, begin[again], 1)
            np.add.at(change, stop[again], -1)
            gone = np.cumsum(change[:-1]) > 0
            left, removed = part.column("text").to_pylist(), [[] for _ in range(part.num_rows)]
            sentence = np.searchsorted(owner, np.arange(part.num_rows + 1))
            for k in np.unique(owner[gone]).tolist():
                own = gone[sentence[k]:sentence[k + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8)))
                removed[k] = edges.reshape(-1, 2).tolist()
                kept = np.flatnonzero(~own) + sentence[k]
                left[k] = b"".join(data[starts[j]:ends[j]].tobytes() for j in kept).decode()
            yield pa.record_batch([
                part.column("doc_id"), pa.array(left, pa.string()), pa.array(np.diff(sentence)),
                pa.array(np.bincount(owner[gone], minlength=part.num_rows)),
                pa.array(removed, pa.list_(pa.list_(pa.int64())))],
                names=["doc_id", "text", "n_sentences", "n_removed", "removed"])

    return keyed.join(sized(lost, "32 + 8L * size(lost)"), "place", "left").select("doc_id", "text", "lost").mapInArrow(
        cut, "doc_id long, text string, n_sentences long, n_removed long, removed array<array<long>>")
