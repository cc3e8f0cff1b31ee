"""Markov attribution against a brute-force walk over explicit visitor paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtrail.plans import markov
from adtrail.sources import load_inputs
from tests import fixture_data
from tests.conftest import data_root


def brute_force_counts(sessions_rows, leads_rows):
    bought = {}
    for r in leads_rows:
        if r.visitor_id is not None and r.created_at is not None and (
                r.closing_reason == "Успешная продажа" or r.status_id == 142):
            bought[r.visitor_id] = min(r.created_at, bought.get(r.visitor_id, r.created_at))
    paths = {}
    for r in sessions_rows:
        if (r.visitor_id is None or r.visit_date is None
                or r.visit_date > bought.get(r.visitor_id, r.visit_date)):
            continue
        if r.medium is not None and r.medium != "organic":
            label = r.source if r.source is not None else "(no source)"
        elif r.medium == "organic":
            label = "organic"
        else:
            label = "none"
        paths.setdefault(r.visitor_id, set()).add((r.visit_date, label))
    counts = {}
    for visitor, touches in paths.items():
        states = [markov.START] + [label for _, label in sorted(touches)]
        states.append(markov.CONVERSION if visitor in bought else markov.NULL)
        for a, b in zip(states, states[1:]):
            if a != b:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


@pytest.mark.parametrize("source", ["fixture", "odd"])
def test_transition_counts_match_explicit_paths(spark, source):
    if source == "fixture":
        inp = fixture_data.inputs(spark)
    else:
        inp = load_inputs(spark, os.path.join(data_root(), "odd"))
    got = {(r.src, r.dst): r.n for r in markov.transition_counts(
        markov.path_touches(inp.sessions, inp.leads)).collect()}
    assert got == brute_force_counts(inp.sessions.collect(), inp.leads.collect())


def test_removal_effects_by_hand():
    """Paths a-b-sale, a-nothing, b-nothing and c-sale.

    From start, half the paths go to a, a quarter each to b and c; a leads to b half the
    time, b to a sale half the time and c always: 1/8 + 1/8 + 1/4 = 1/2 convert.  Without a
    3/8 remain, without b 1/4 and without c 1/4.
    """
    start, sale, none = markov.START, markov.CONVERSION, markov.NULL
    effects = markov.removal_effects({
        (start, "a"): 2, (start, "b"): 1, (start, "c"): 1, ("a", "b"): 1, ("a", none): 1,
        ("b", sale): 1, ("b", none): 1, ("c", sale): 1})
    assert effects == pytest.approx({"a": 0.25, "b": 0.5, "c": 0.5})


def test_removal_effects_on_fixture(spark):
    inp = fixture_data.inputs(spark)
    out = {r.channel: r for r in markov.markov_channel_attribution(
        spark, inp.sessions, inp.leads).collect()}
    # Every converting path passes through vk or yandex; removing vk loses most.
    assert out["vk"].removal_effect > out["yandex"].removal_effect > 0
    assert out["none"].removal_effect == pytest.approx(0.0, abs=1e-12)
    total = sum(r.attributed_purchases for r in out.values())
    buyers = inp.leads.where("closing_reason = 'Успешная продажа' OR status_id = 142") \
        .join(inp.sessions.select("visitor_id").distinct(), "visitor_id", "left_semi")
    assert total == pytest.approx(buyers.count())
    assert sum(r.attributed_revenue for r in out.values()) == pytest.approx(
        buyers.agg(F.sum("amount")).first()[0])
