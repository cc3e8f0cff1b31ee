"""Merkle trees over made-up rows, compared with trees built level by level in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from adtrail.llm.manifest import verify_texts

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, c0 int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(row: tuple, text: str | None) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings before and after it, upwards."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            start = k // 16 * 16
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + 16])))
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        at = [k // 16 for k in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 257, "é": 16, "z": 17, "b": 4100},
                                   {f"s{k}": 1 + k % 3 for k in range(300)}])
def test_proofs_match_plain_trees(spark, sizes):
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            k = len(rows)
            text = None if k % 50 == 7 else "" if k % 50 == 8 else f"Text {k} ü"
            rows.append((k, source, "en" if k % 3 else None, k % 5 or None, text,
                         "changed" if k % 10 == 3 else text, 1))
    expected, subroots = {}, []
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row_digest(r, r[4]) for r in rows if r[1] == s]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    for source, above in zip(order, upper):
        for row, path in zip((r for r in rows if r[1] == source), trees[source][1]):
            folded = row_digest(row, row[5])
            for before, after in path + above:
                folded = digest(before + folded + after)
            expected[row[0]] = (row_digest(row, row[4]), trees[source][0], root,
                                digest("".join(a + b for a, b in path + above)), folded,
                                row[4] == row[5])
    docs = spark.createDataFrame(rows, DOCS).orderBy(F.rand(2))
    assert {r[0]: tuple(r)[1:] for r in verify_texts(docs).collect()} == expected


def test_odd_tables(spark):
    row = (None, None, None, None, None, None, None)
    found = verify_texts(spark.createDataFrame([row, row], DOCS)).collect()
    assert len(found) == 2 and all(r.verified for r in found) and found[0].leaf == digest("-----")
    assert verify_texts(spark.createDataFrame([], DOCS)).count() == 0
