"""Expected results on the hand-made data set, worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from adtrail.plans import attribution, marts, reports
from tests import fixture_data


@pytest.fixture(scope="module")
def inp(spark):
    return fixture_data.inputs(spark)


@pytest.fixture(scope="module")
def attr(inp):
    return attribution.last_paid_click(inp.sessions, inp.leads).cache()


@pytest.fixture(scope="module")
def mart(attr, inp):
    return marts.campaign_costs(attr, inp.spend_tables()).cache()


def test_last_paid_click(attr):
    got = attr.orderBy(*attribution.attribution_display()).select(
        "visitor_id", "utm_source", "lead_id", "amount").collect()
    assert [tuple(r) for r in got] == [
        ("a", "yandex", "L1", 1000), ("c", "vk", "L3", 500), ("d", "vk", "L5", 300),
        ("g", "vk", "L7", 250), ("h", "vk", None, None), ("b", "vk", None, None)]


def test_campaign_costs(mart):
    got = [tuple(r) for r in mart.orderBy(*marts.cost_display()).collect()]
    assert got == [
        (date(2024, 5, 2), 1, "yandex", "cpc", "beta", 1, 1, 1000, 200),
        (date(2024, 5, 1), 2, "vk", "cpc", "alpha", 2, 1, 500, 100),
        (date(2024, 6, 1), 1, "vk", "cpc", None, 1, 1, 250, 0),
        (date(2024, 5, 2), 1, "vk", "cpc", "alpha", 0, 0, None, 0),
        (date(2024, 5, 4), 1, "vk", "cpc", "alpha", 0, 0, None, 50)]


def test_daily_visits_by_channel(inp):
    got = [tuple(r) for r in reports.daily_visits_by_channel(inp.sessions).collect()]
    assert got == [("01-05-2024", "paid_channel", 4), ("01-06-2024", "paid_channel", 1),
                   ("02-05-2024", "organic", 2), ("02-05-2024", "paid_channel", 3),
                   ("03-05-2024", "organic", 1), ("04-05-2024", "paid_channel", 1)]


def test_month_name_labels(inp):
    paid = [tuple(r) for r in reports.monthly_paid_visits(inp.sessions).collect()]
    assert paid == [("vk", "june     -2024", 1), ("vk", "may      -2024", 6),
                    ("yandex", "may      -2024", 2)]
    organic = [tuple(r) for r in reports.monthly_organic_visits(inp.sessions).collect()]
    assert organic == [("google", "may      -2024", 2)]


def test_money_reports(mart):
    assert [tuple(r) for r in reports.unit_economics_by_source(mart).collect()] == [
        ("vk", 50.0, 75.0, 150.0, 266.67), ("yandex", 200.0, 200.0, 200.0, 400.0)]
    assert [tuple(r) for r in reports.total_cost_and_revenue(mart).collect()] == [(350, 1750)]
    assert [tuple(r) for r in reports.unit_economics_overall(mart).collect()] == [
        (58.0, 88.0, 117.0, 4.0)]
    assert [tuple(r) for r in reports.attributed_funnel(mart).collect()] == [(6, 4, 3)]
    assert [tuple(r) for r in reports.daily_spend_by_source(mart).collect()] == [
        (date(2024, 5, 1), "vk", 100), (date(2024, 5, 2), "yandex", 200),
        (date(2024, 5, 4), "vk", 50)]
    assert [tuple(r) for r in reports.monthly_roi(mart).collect()] == [
        ("05-2024", 1500, 350, 342.86), ("06-2024", 250, 0, None)]
    assert sorted(r[0] for r in reports.monthly_purchases(mart).collect()) == [1, 2]
    assert sorted(tuple(r) for r in reports.daily_revenue_by_source(mart).collect()) == [
        (date(2024, 5, 1), "vk", 500), (date(2024, 5, 2), "yandex", 1000),
        (date(2024, 5, 4), "vk", 0)]


def test_conversion_and_pair_counts(inp):
    rates = sorted(tuple(r) for r in reports.conversion_rates(inp.sessions, inp.leads).collect())
    assert rates == [(100.0, 100.0, 100.0), (128.571, 88.889, 114.286)]
    assert reports.purchases_after_visit(inp.sessions, inp.leads).first()[0] == 8
    assert reports.registered_leads(inp.sessions, inp.leads).first()[0] == 7


def test_time_to_purchase_p90(attr):
    assert reports.time_to_purchase_p90(attr).first()[0] == timedelta(days=10)


def test_empty_inputs(spark):
    empty = fixture_data.inputs(spark, sessions=[], leads=[], vk=[], ya=[])
    attr = attribution.last_paid_click(empty.sessions, empty.leads)
    mart = marts.campaign_costs(attr, empty.spend_tables())
    assert attr.count() == 0 and mart.count() == 0
    assert [tuple(r) for r in reports.total_cost_and_revenue(mart).collect()] == [(None, None)]
    assert reports.time_to_purchase_p90(attr).first()[0] is None
    assert reports.purchases_after_visit(empty.sessions, empty.leads).first()[0] == 0


def test_null_visit_date_is_latest_and_null_visitor_is_one_row(spark):
    rows = [("a", "2024-05-01 09:00:00", "vk", "cpc", "alpha")]
    inp = fixture_data.inputs(spark, sessions=rows, leads=[], vk=[], ya=[])
    extra = spark.createDataFrame(
        [("a", None, None, "yandex", "cpc", "beta"), (None, None, None, "vk", "cpc", "x"),
         (None, None, None, "vk", "cpc", "y")], inp.sessions.schema)
    attr = attribution.last_paid_click(inp.sessions.unionByName(extra), inp.leads)
    got = sorted((r.visitor_id or "", r.utm_campaign) for r in attr.collect())
    assert got == [("", "x"), ("a", "beta")]
    mart = marts.campaign_costs(attr, inp.spend_tables())
    assert sorted(r.visitors_count for r in mart.collect()) == [0, 1]


def test_first_platform_zero_spend_still_wins(spark):
    inp = fixture_data.inputs(
        spark, vk=[("2024-05-02 00:00:00", "yandex", "cpc", "beta", 0)])
    attr = attribution.last_paid_click(inp.sessions, inp.leads)
    mart = marts.campaign_costs(attr, inp.spend_tables())
    row = mart.where("utm_source = 'yandex'").first()
    assert row.total_cost == 0


def test_results_do_not_depend_on_session_time_zone(spark):
    # Visits and leads around a daylight-saving change, made up for the test.
    rows = [("x", "2024-03-10 01:30:00", "vk", "cpc", "alpha"),
            ("x", "2024-03-10 03:10:00", "yandex", "cpc", "beta"),
            ("y", "2024-11-03 01:20:00", "vk", "cpc", "alpha")]
    leads = [("x", "L9", "2024-03-10 03:40:00", 10, fixture_data.SALE, 142),
             ("y", "L10", "2024-11-03 01:50:00", 20, fixture_data.SALE, 142)]
    inp = fixture_data.inputs(spark, sessions=rows, leads=leads, vk=[], ya=[])

    def run():
        attr = attribution.last_paid_click(inp.sessions, inp.leads)
        return (sorted(tuple(r) for r in attr.collect()),
                reports.time_to_purchase_p90(attr).first()[0])

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc[1] == timedelta(minutes=30)
