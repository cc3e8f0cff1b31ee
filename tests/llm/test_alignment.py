"""Token links of made-up texts, compared with a check of every pair of tokens."""

from __future__ import annotations

import collections
import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from adtrail.llm import alignment

TEXTS = ["The house on the hill, isn't it?", "Das Häuschen  steht\n\nam Fluss.", "今天天气很好 🤖🤖", "x",
         "", None, "a▁b is changed by one side", "<|endoftext|> </s> <0x41>", "\t\r\n ", "of " * 300,
         "The house on the hill, isn't it?", "\x00 1234567890 $$$ ...", "n" * 3000]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(text: str, paths: list[str]) -> list[list[tuple[int, int, int]]]:
    """Tokens (start, end, id) by the tokenizers' own libraries; none if the bytes differ."""
    plain = tokenizers.Tokenizer.from_file(paths[0])
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    values = alignment._printable_bytes()
    a = [(k, bytes(values[c] for c in plain.id_to_token(k)))
         for k in plain.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
          else pieces.id_to_piece(k).replace("▁", " ").encode()) for k in pieces.encode(text)]
    sides = []
    for side in (a, b):
        if not text or b"".join(piece for _, piece in side) != b" " + text.encode():
            return [[], []]
        at, found = 0, []
        for k, piece in side:
            found.append((at, at + len(piece), k))
            at += len(piece)
        sides.append(found)
    return sides


def written(a: list, b: list) -> str:
    ends = sorted({x[1] for x in a} & {x[1] for x in b})
    return ";".join("|".join(",".join(str(k) for s, e, k in side if start <= s and e <= end)
                             for side in (a, b)) for start, end in zip([0, *ends], ends))


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 40, 0])
def test_links_match_all_pairs(spark, paths, monkeypatch, frequent):
    """With fewer pairs held by every task, more of them, or all, meet their counts in the join."""
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    cut = [spans(t or "", paths) for t in TEXTS]
    links = [[(x, y) for s, e, x in a for s2, e2, y in b if s < e2 and s2 < e] for a, b in cut]
    docs = collections.Counter(pair for own in links for pair in set(own))
    best = {x: max(n for (x2, _), n in docs.items() if x2 == x) for x, _ in docs}
    expected = {k: (len(a), len(b), len({e for _, e, _ in a} & {e for _, e, _ in b}), len(own),
                    sum(docs[p] == best[p[0]] for p in own), sum(docs[p] for p in own), written(a, b))
                for k, ((a, b), own) in enumerate(zip(cut, links))}
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn(
        "groups", F.lit("clash")).repartition(3)
    found = alignment.score_links(alignment.align_tokens(rows, *paths)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert expected[6][0] == 0 and expected[0][0] > 5


def test_empty_table_and_endless_white_space(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokens(empty, *paths)).count() == 0
    gap = spark.createDataFrame([(1, "a" + " " * 200_000 + "b")], "doc_id long, text string")
    assert alignment.align_tokens(gap, *paths).first().n_a > 1
