"""Lookups by visitor when too many visitors have leads for a broadcast."""

from __future__ import annotations

import pytest

from adtrail.operators import joins
from adtrail.plans import attribution, journeys
from adtrail.sources import load_inputs
from tests.helpers import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("listed", [0, 200_000])
@pytest.mark.parametrize("query,sql", [
    (attribution.lead_touch_attribution, attribution.LEAD_TOUCH_ATTRIBUTION_SQL),
    (journeys.landing_page_performance, journeys.LANDING_PAGE_PERFORMANCE_SQL)])
def test_visits_meet_leads_by_day(spark, odd_dir, monkeypatch, query, sql, listed):
    """With a long list, no join brings all visits of a visitor together."""
    monkeypatch.setattr(joins, "LISTED_KEYS", listed)
    inp = load_inputs(spark, odd_dir, "sessions", "leads")
    found = query(inp.sessions, inp.leads)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftSemi" in plan) == bool(listed)
    assert_same(spark_rows(found), duck_rows(sql, odd_dir))
