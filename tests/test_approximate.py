"""Approximate queries stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.sources import load_inputs
from adtrail.functions.expressions import is_paid, is_purchase, micros_between


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_monthly_unique_visitors_within_five_percent(spark, data):
    got = {r.visit_month: r for r in jobs.approx_monthly_unique_visitors(spark, data).collect()}
    s = load_inputs(spark, data).sessions.where(F.col("visit_date").isNotNull())
    exact = s.groupBy(F.trunc(F.col("visit_date").cast("date"), "month").alias("m")).agg(
        F.count_distinct("visitor_id").alias("v"),
        F.count_distinct(F.when(is_paid(), F.col("visitor_id"))).alias("p"),
        F.count("visitor_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.m]
        assert g.visits == r.n
        for est, true in [(g.visitors, r.v), (g.paid_visitors, r.p)]:
            assert est == true if true == 0 else abs(est - true) <= 0.05 * true


def test_daily_unique_visitors_by_source(spark, data):
    got = {(r.visit_day, r.source): r
           for r in jobs.approx_daily_unique_visitors_by_source(spark, data).collect()}
    s = load_inputs(spark, data).sessions.where(F.col("visit_date").isNotNull())
    exact = s.groupBy(F.col("visit_date").cast("date").alias("d"), "source").agg(
        F.count_distinct("visitor_id").alias("v"), F.count("visitor_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.d, r.source)]
        assert g.visits == r.n
        if r.v < 100:
            assert g.visitors == r.v
        else:
            assert abs(g.visitors - r.v) <= 0.05 * r.v


def _rank_window_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo, hi = target - 0.01 * n, target + 0.01 * n
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return positions and positions[0] <= hi and positions[-1] >= lo


def test_time_to_purchase_p90_rank_error(spark, data):
    attr = jobs.last_paid_click(spark, data)
    values = sorted(r[0] for r in attr.where(is_purchase()).select(
        micros_between("visit_date", "created_at")).collect() if r[0] is not None)
    row = jobs.approx_time_to_purchase_p90(spark, data).first()
    assert row.purchases == len(values)
    got = row.percentile_approx
    micros = (got.days * 86400 + got.seconds) * 10**6 + got.microseconds
    assert _rank_window_ok(values, micros, 0.9)


def test_purchase_amount_quantiles_rank_error(spark, data):
    attr = jobs.last_paid_click(spark, data).where(is_purchase() & F.col("amount").isNotNull())
    groups = {}
    for r in attr.select("utm_source", "amount").collect():
        groups.setdefault(r.utm_source, []).append(r.amount)
    got = jobs.approx_purchase_amount_quantiles(spark, data).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.utm_source])
        assert r.purchases == len(values) and r.revenue == sum(values)
        assert _rank_window_ok(values, r.p50, 0.5) and _rank_window_ok(values, r.p90, 0.9)


def test_top_campaigns_heavy_hitters(spark, data):
    s = load_inputs(spark, data).sessions.where(is_paid() & F.col("campaign").isNotNull())
    counts = {r.campaign: r[1] for r in s.groupBy("campaign").count().collect()}
    n = sum(counts.values())
    got = {r.campaign: r.est_visits for r in jobs.approx_top_campaigns_by_visits(spark, data).collect()}
    for c, f in counts.items():
        if f >= 0.01 * n:
            assert c in got
        if f < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counts[c]) <= 0.001 * n
