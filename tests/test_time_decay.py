"""Time-decay attribution on small hand-made rows, against a brute-force split."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adtrail.plans import attribution
from tests import fixture_data
from tests.fixture_data import SALE, ts

SESSIONS = [
    # x: touches one and two half-lives before the purchase, one at the instant.
    ("x", "2024-05-01 10:00:00", "vk", "cpc", "alpha"),
    ("x", "2024-05-08 10:00:00", "yandex", "cpc", "beta"),
    ("x", "2024-05-15 10:00:00", "vk", "cpc", "alpha"),
    ("x", "2024-05-15 11:00:00", "google", "organic", None),
    ("x", "2024-05-16 10:00:00", "vk", "cpc", "alpha"),
    # y: a repeated row counts twice; a NULL medium and a NULL campaign.
    ("y", "2024-05-02 09:00:00", "vk", "cpc", None),
    ("y", "2024-05-02 09:00:00", "vk", "cpc", None),
    ("y", "2024-05-03 09:00:00", "direct", None, None),
    ("y", "2024-05-05 09:00:00", "yandex", "cpc", "beta"),
    # w: only visits after the purchase, so it gives no credit.
    ("w", "2024-06-01 09:00:00", "vk", "cpc", "alpha"),
    (None, "2024-05-02 09:00:00", "vk", "cpc", "alpha"),
]

LEADS = [
    ("x", "X1", "2024-05-15 10:00:00", 700, SALE, 142),
    ("x", "X2", "2024-05-20 10:00:00", 300, None, 142),
    ("y", "Y1", "2024-05-06 09:00:00", 1000, SALE, 141),
    ("y", "Y1", "2024-05-06 09:00:00", 1000, SALE, 141),
    ("y", "Y2", "2024-05-07 09:00:00", 800, "lost", 143),
    ("w", "W1", "2024-05-20 09:00:00", 400, SALE, 142),
    ("q", "Q1", "2024-05-20 09:00:00", 400, SALE, 142),
]


def brute_force(sessions, leads, half_life_days=7.0):
    """Pair every purchase with each of its touches and split by the decayed weights."""
    buys = {(v, i, t, a) for v, i, t, a, r, s in leads
            if v is not None and a is not None and (r == SALE or s == 142)}
    credit, givers = defaultdict(float), defaultdict(set)
    for v, lead_id, created, amount in buys:
        touches = [(ts(t), src, m, c) for sv, t, src, m, c in sessions
                   if sv == v and m is not None and m != "organic" and ts(t) <= ts(created)]
        latest = max((t for t, *_ in touches), default=None)
        weights = [0.5 ** ((latest - t).total_seconds() / 86400 / half_life_days)
                   for t, *_ in touches]
        for (t, src, m, c), w in zip(touches, weights):
            key = (t.date(), src, m, c)
            credit[key] += amount * w / sum(weights)
            givers[key].add(lead_id)
    return sorted((k[0], k[1], k[2], k[3] or "", round(credit[k], 6), len(givers[k]))
                  for k in credit)


def run(spark, sessions, leads, half_life_days=7.0):
    inp = fixture_data.inputs(spark, sessions=sessions, leads=leads, vk=[], ya=[])
    rows = attribution.time_decay_attribution(
        inp.sessions, inp.leads, half_life_days).collect()
    return sorted((r.visit_date, r.utm_source, r.utm_medium, r.utm_campaign or "",
                   round(r.credited_revenue, 6), r.purchases) for r in rows)


def test_matches_brute_force(spark):
    assert run(spark, SESSIONS, LEADS) == brute_force(SESSIONS, LEADS)


def test_halving_weights_by_hand(spark):
    got = {(r[0].isoformat(), r[1]): (r[4], r[5]) for r in run(spark, SESSIONS, LEADS)}
    # X1: weights 1/4, 1/2, 1 of 700 -> 100, 200, 400; X2 adds its own split on top.
    x2 = [0.5 ** (19 / 7), 0.5 ** (12 / 7), 0.5 ** (5 / 7), 0.5 ** (4 / 7)]
    share = [300 * w / sum(x2) for w in x2]
    assert got[("2024-05-01", "vk")] == (round(100 + share[0], 6), 2)
    assert got[("2024-05-08", "yandex")] == (round(200 + share[1], 6), 2)
    assert got[("2024-05-15", "vk")] == (round(400 + share[2], 6), 2)
    assert got[("2024-05-16", "vk")] == (round(share[3], 6), 1)
    assert sum(v[0] for v in got.values()) == pytest.approx(700 + 300 + 1000)


@pytest.mark.parametrize("half_life_days", [1 / 24, 1 / 1440])
def test_short_half_lives(spark, half_life_days):
    assert run(spark, SESSIONS, LEADS, half_life_days) == brute_force(
        SESSIONS, LEADS, half_life_days)
