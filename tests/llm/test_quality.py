"""Quality scores of made-up texts: held-out accuracy, and a density worked out directly."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from adtrail.llm.quality import describe_texts, fit_quality, score_quality, text_statistics


def prose(rng: random.Random) -> str:
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))).capitalize()
                    + "." * (k % 9 == 8) for k in range(rng.randint(5, 200)))


@pytest.fixture(scope="module")
def rows():
    """Good texts are plain prose; bad ones shout, repeat one line or carry marks (made up)."""
    rng = random.Random(6)
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: (t[:30] + "\n") * 20,
             lambda t: t.replace(" ", "$# ")]
    return [(k, prose(rng) if k % 4 else spoil[k % 3](prose(rng)), int(k % 4 > 0))
            for k in range(600)]


def test_scores_of_held_out_texts(spark, rows):
    labelled = spark.createDataFrame([*rows[:400], (900, "unlabelled", None)],
                                     "doc_id long, text string, quality int")
    model = fit_quality(describe_texts(labelled))
    docs = spark.createDataFrame([(k, t, 5) for k, t, _ in rows[400:]] + [(900, None, 5), (901, "", 5)],
                                 "doc_id long, text string, score int")
    found = {r.doc_id: r for r in score_quality(describe_texts(docs), model).collect()}
    assert sum(found[k].predicted == label for k, _, label in rows[400:]) >= 198
    assert found[900].score == found[901].score
    x = text_statistics(pa.array([rows[500][1]]))[0]
    logs = []
    for mean, factor in zip(model.means, model.factors):
        covariance = np.linalg.inv(factor.T @ factor)
        logs.append(-0.5 * (x - mean) @ np.linalg.solve(covariance, x - mean)
                    - 0.5 * np.linalg.slogdet(covariance)[1])
    expected = 1 / (1 + np.exp(-(model.scale * (logs[1] - logs[0]) + model.prior)))
    assert found[500].score == pytest.approx(expected)


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3)])
def test_one_class_says_nothing(spark, labels, score):
    labelled = spark.createDataFrame([("some text", x) for x in labels], "text string, quality int")
    docs = spark.createDataFrame([("some text",), (None,)], "text string")
    found = score_quality(describe_texts(docs), fit_quality(describe_texts(labelled))).collect()
    assert [r.score for r in found] == pytest.approx([score] * 2)
