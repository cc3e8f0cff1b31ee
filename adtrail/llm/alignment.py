"""Align the tokens that two tokenizers cut the same texts into, and count their links.

Both tokenizers tile a text's bytes.  The token that starts later in an overlap starts
inside the other one, so looking up the covering token for every token start, in both
directions, finds all overlaps.  Where tokens of both sides end at one byte, a group ends.

How often an id pair is linked tells how well two vocabularies map onto each other.  The
pairs that most documents share are few, and every task holds them; all others meet their
counts in a join, where none of them can be a hot key.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing
from adtrail.session import materialize

# How byte-level BPE cuts a text into words before it merges bytes within them.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
LONG_GAP = 10_000
# Pairs held by every task: those that more than 1 of FREQUENT_PAIRS (document, pair)
# entries name, so there are never more of them.
FREQUENT_PAIRS = 1 << 20
# Pairs that a counting task gathers before it hands on what it has.
GATHERED_PAIRS = 1 << 22


class Vocabulary:
    """One side: ``encode`` gives the ids of texts, ``pieces`` each id's bytes."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces])
        # Each id in decimal, followed by what may come after it in a list of groups.
        self.written = np.array([f"{k}{after}" for k in range(len(pieces)) for after in
                                 (",", "|", ";", "")], object)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def byte_level(model: bytes) -> Vocabulary:
    """A byte-level BPE from the content of its JSON file; no text is a special token."""
    import tiktoken
    import tokenizers

    stored = json.loads(model)
    special = {token["content"] for token in stored["added_tokens"]}
    values = _printable_bytes()
    ids = {bytes(values[c] for c in token): k for token, k in stored["model"]["vocab"].items()
           if token not in special}
    pieces = [b""] * (max(stored["model"]["vocab"].values()) + 1)
    for piece, k in ids.items():
        pieces[k] = piece
    # Ids follow the order of merges, so they serve as ranks.
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ids,
                                 special_tokens={})
    # Slower, but its pattern also gets through white space of any length.
    patient = tokenizers.Tokenizer.from_str(model.decode())
    patient.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            return patient.encode(" " + text, add_special_tokens=False).ids
        return encoding.encode_ordinary(" " + text)

    return Vocabulary(lambda texts: [encode(text) for text in texts], pieces)


@cache
def sentence_pieces(model: bytes) -> Vocabulary:
    """A piece vocabulary with byte fallback from the content of its model file."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = []
    for k in range(processor.vocab_size()):
        piece = processor.id_to_piece(k)
        pieces.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(k)
                      else piece.replace("▁", " ").encode())
    return Vocabulary(lambda texts: processor.encode(texts, num_threads=1), pieces)


def load_model(path: str) -> tuple[Callable[[bytes], Vocabulary], bytes]:
    """How to read a tokenizer file, by its ending, and its content for the workers."""
    with open(path, "rb") as file:
        return (byte_level if path.endswith(".json") else sentence_pieces), file.read()


def _cut(texts: list[str], sides: list[Vocabulary]) -> list[pd.DataFrame]:
    """Tokens of both sides: text number, first byte, end and id, over all texts' bytes.

    Texts that a side doesn't give back byte for byte have no tokens on either side.
    """
    found = [side.encode(texts) for side in sides]
    for k, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.pieces.__getitem__, lists[k])) != whole
                           for side, lists in zip(sides, found)):
            found[0][k] = found[1][k] = []
    frames = []
    for side, lists in zip(sides, found):
        counts = np.array([len(x) for x in lists])
        token = np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum()))
        end = np.cumsum(side.sizes[token])
        frames.append(pd.DataFrame({"text": np.repeat(np.arange(len(texts)), counts),
                                    "start": end - side.sizes[token], "end": end, "id": token}))
    return frames


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All overlapping tokens as text number, id on side a and id on side b."""
    over = pd.merge_asof(a[["text", "start", "id"]], b[["text", "start", "id"]], on="start",
                         by="text", suffixes=("_a", "_b"))
    under = pd.merge_asof(b[["text", "start", "id"]], a.assign(at=a["start"])[
        ["text", "start", "id", "at"]], on="start", by="text", suffixes=("_b", "_a"))
    # Tokens that start together have been found from side a.
    under = under[under["start"] != under["at"]]
    return pd.concat([over, under])[["text", "id_a", "id_b"]]


def _groups(a: pd.DataFrame, b: pd.DataFrame, sides: list[Vocabulary],
            n_texts: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups in each text, and the groups written out: ``a1,a2|b1;a3|b2``."""
    common = np.intersect1d(a["end"], b["end"], assume_unique=True)
    groups = [np.searchsorted(common, side["end"]) for side in (a, b)]
    sizes = [np.bincount(group, minlength=len(common)) for group in groups]
    # Tokens of side b that stand before a group, and tokens of side a up to its end.
    others = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
    written = np.empty(len(a) + len(b), object)
    for k, (side, group) in enumerate(zip((a, b), groups)):
        text, after = side["text"].to_numpy(), np.zeros(len(side), np.int64)
        after[np.append(group[1:] != group[:-1], True)[:len(side)]] = 1 + k
        if k:
            after[np.append(text[1:] != text[:-1], True)[:len(side)]] = 3
        written[np.arange(len(side)) + others[k][group]] = sides[k].written[
            side["id"].to_numpy() * 4 + after]
    tokens = np.bincount(a["text"], minlength=n_texts) + np.bincount(b["text"], minlength=n_texts)
    lists = ["".join(part) for part in np.split(written, np.cumsum(tokens)[:-1])]
    closing = np.append(groups[0][1:] != groups[0][:-1], True)[:len(a)]
    return np.bincount(a["text"].to_numpy()[closing], minlength=n_texts), lists


def _pack(pairs: np.ndarray, times: np.ndarray) -> bytes:
    steps = np.diff(pairs, prepend=0)
    return pa.compress(steps.tobytes() + times.astype(np.int32).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs of a text (a * 2**32 + b), ascending, and how often each links."""
    data = pa.decompress(packed, n_pairs * 12, "zstd", asbytes=True)
    return (np.cumsum(np.frombuffer(data, np.int64, n_pairs)),
            np.frombuffer(data, np.int32, n_pairs, n_pairs * 8))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Cut every text by both tokenizers and align the tokens by the bytes they cover.

    ``docs`` has doc_id and text; ``path_a`` and ``path_b`` name a byte-level BPE (.json) or
    a piece model (.model) each.  A space goes before every text, and strings of special
    tokens are plain text.  Returns one row per row: doc_id, n_a, n_b (tokens), n_groups,
    n_links (overlapping tokens), ``groups`` (ids of each group's tokens, ``a1,a2|b1;a3|b2``),
    n_pairs and pairs (distinct linked ids, see ``unpack``).  A null or empty text, or one
    that a tokenizer changes, has no tokens: counts are 0 and groups is ''.
    """
    spark = docs.sparkSession
    readers, models = zip(*(load_model(os.fspath(path)) for path in (path_a, path_b)))
    models = spark.sparkContext.broadcast(models)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [read(model) for read, model in zip(readers, models.value)]
        for part in hashing.chunks(batches):
            n = part.num_rows
            a, b = _cut(part.column("text").fill_null("").to_pylist(), sides)
            links = _overlaps(a, b)
            text = links["text"].to_numpy()
            span = 1 << 32
            pair = links["id_a"].to_numpy() * len(sides[1].pieces) + links["id_b"].to_numpy()
            room = len(sides[0].pieces) * len(sides[1].pieces)
            keyed, times = np.unique(text * room + pair, return_counts=True)
            owner, pair = keyed // room, keyed % room
            pair = pair // len(sides[1].pieces) * span + pair % len(sides[1].pieces)
            n_pairs = np.bincount(owner, minlength=n)
            cuts = np.cumsum(n_pairs)[:-1]
            packed = [_pack(*x) for x in zip(np.split(pair, cuts), np.split(times, cuts))]
            n_groups, groups = _groups(a, b, sides, n)
            counts = [np.bincount(a["text"], minlength=n), np.bincount(b["text"], minlength=n),
                      n_groups, np.bincount(text, minlength=n), n_pairs]
            yield pa.record_batch(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(groups, pa.string()), pa.array(packed, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_pairs", "groups", "pairs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_pairs long, "
               "groups string, pairs binary")


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, pair and times of all linked pairs of a batch."""
    counts = np.asarray(batch.column("n_pairs"))
    found = [unpack(packed, n) for packed, n in zip(
        batch.column("pairs").to_pylist(), counts.tolist())]
    return (np.repeat(np.arange(len(counts)), counts), *(np.concatenate(x) for x in zip(*found)))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each linked id pair: docs (rows that hold it) and best (no pair of its id a has more)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pair, docs = (np.concatenate(x) for x in zip(*waiting))
            pair, place = np.unique(pair, return_inverse=True)
            return pair, np.bincount(place, weights=docs).astype(np.int64)

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(x) for x in merged()], names=["pair", "docs"])

        for batch in batches:
            if batch.num_rows:
                _, pair, _ = _unpacked(batch)
                waiting.append(np.unique(pair, return_counts=True))
            if sum(len(pair) for pair, _ in waiting) > GATHERED_PAIRS:
                waiting[:] = [merged()]
                if len(waiting[0][0]) > GATHERED_PAIRS // 2:
                    yield rows()
                    waiting.clear()
        if waiting:
            yield rows()

    counts = materialize(aligned.select("n_pairs", "pairs").mapInArrow(
        gather, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs")))
    side_a = F.shiftright("pair", 32)
    most = counts.groupBy(side_a.alias("a")).agg(F.max("docs").alias("most"))
    return counts.withColumn("a", side_a).join(most, "a").select(
        "pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to rows of ``align_tokens`` in place of pairs and n_pairs.

    A link counts as many rows as hold its id pair.  ``count_sum`` adds this over a row's
    links, and ``n_best`` is the number of links whose count is the highest of their id on
    side a.  Rows without links have 0.
    """
    spark = aligned.sparkSession
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(count_pairs(aligned))
    entries = counts.agg(F.sum("docs")).first()[0] or 0
    frequent = F.col("docs") * FREQUENT_PAIRS > entries
    held = counts.where(frequent).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast(
        [held[c].to_numpy(t) for c, t in (("pair", np.int64), ("docs", np.int64), ("best", bool))])

    def look_up(batch: pa.RecordBatch) -> tuple:
        owner, pair, times = _unpacked(batch)
        place = np.searchsorted(known.value[0], pair)
        place[place == len(known.value[0])] = 0
        found = (known.value[0][place] == pair) if len(known.value[0]) else np.zeros(len(pair), bool)
        return owner, pair, times, place, found

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner, _, times, place, found = look_up(batch)
                owner, times, place = owner[found], times[found].astype(np.int64), place[found]
                sums = np.zeros((2, batch.num_rows), np.int64)
                np.add.at(sums[0], owner, times * known.value[2][place])
                np.add.at(sums[1], owner, times * known.value[1][place])
                yield pa.record_batch([batch.column("row"), *(pa.array(s) for s in sums)],
                                      names=["row", "n_best", "count_sum"])

    def list_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner, pair, times, _, found = look_up(batch)
                rows = np.asarray(batch.column("row"))[owner[~found]]
                yield pa.record_batch([pa.array(rows), pa.array(pair[~found]),
                                       pa.array(times[~found])], names=["row", "pair", "times"])

    packed = aligned.select("row", "n_pairs", "pairs")
    others = packed.mapInArrow(list_others, "row long, pair long, times int").join(
        counts.where(~frequent), "pair").select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("n_best"),
        (F.col("times") * F.col("docs")).alias("count_sum"))
    sums = packed.mapInArrow(add_frequent, "row long, n_best long, count_sum long").unionByName(
        others).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                   F.sum("count_sum").alias("count_sum"))
    return aligned.drop("n_pairs", "pairs").join(sums, "row").drop("row")
