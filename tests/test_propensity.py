"""The propensity score ranks later closed leads well (held-out AUC)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtrail.functions.expressions import is_purchase
from adtrail.plans import propensity
from adtrail.sources import load_inputs
from tests.conftest import data_root


def _auc(pairs):
    ranked = sorted(pairs, key=lambda p: p[0])
    ranks, i = {}, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(ranked) if y == 1]
    n1, n0 = len(pos), len(ranked) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_held_out_auc(spark):
    inp = load_inputs(spark, os.path.join(data_root(), "sf0.1"))
    scores = propensity.lead_purchase_propensity(inp.sessions, inp.leads)
    later = inp.leads.distinct().where(
        F.col("status_id").isin(142, 143)
        & (F.col("created_at") >= F.lit("2023-08-01").cast("timestamp_ntz"))).select(
        "lead_id", is_purchase().cast("int").alias("y"))
    rows = later.join(scores, "lead_id").collect()
    assert len(rows) >= 500
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([(r.score, r.y) for r in rows]) >= 0.58
    assert scores.count() == inp.leads.select("lead_id").distinct().count()
