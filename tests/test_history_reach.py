"""Past versions, reach, credited purchases and click ids on small rows made up for the tests."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from adtrail.plans import attribution, reach
from tests.helpers import assert_same, duck_rows_from_frames, spark_rows

SALE = "Успешная продажа"
VISITS = ("visitor_id string, visit_date timestamp_ntz, landing_page string, source string, "
          "medium string, campaign string")
LEADS = ("visitor_id string, lead_id string, created_at timestamp_ntz, amount long, "
         "closing_reason string, status_id long")


def at(day: int, hour: int = 12) -> datetime.datetime:
    return datetime.datetime(2023, 6, day, hour)


def test_reach_adds_up_from_days(spark):
    visits = spark.createDataFrame([(who, at(day), None, "vk", medium, None) for who, day, medium in [
        ("a", 1, "cpc"), ("a", 1, "cpc"), ("a", 3, None), ("b", 3, "organic"), ("a", 4, "cpc")]], VISITS)
    found = {(r.first_day.day, r.last_day.day): (r.visitors, r.paid_visitors)
             for r in reach.unique_visitors_by_period(reach.returns_by_day(visits)).collect()}
    assert found == {(1, 1): (1, 1), (1, 3): (2, 1), (1, 4): (2, 1), (3, 3): (2, 0), (3, 4): (2, 1),
                     (4, 4): (1, 1)}


@pytest.mark.parametrize("model,sql", [
    (attribution.linear_paid_attribution, attribution.LINEAR_PAID_ATTRIBUTION_SQL),
    (attribution.position_based_attribution, attribution.POSITION_BASED_ATTRIBUTION_SQL),
    (attribution.time_decay_attribution, attribution.TIME_DECAY_ATTRIBUTION_SQL)])
def test_a_corrected_lead_is_one_purchase(spark, model, sql):
    """Lead 1 is stored with two amounts, and another lead has no id."""
    visits = spark.createDataFrame([("v", at(2), None, "vk", "cpc", "a"), ("w", at(2), None, "ya", "cpc", "b"),
                                    ("v", at(4), None, "ya", "cpc", "b")], VISITS)
    leads = spark.createDataFrame([("v", "1", at(3), 10, SALE, 0), ("v", "1", at(5), 30, SALE, 0),
                                   ("w", None, at(3), 8, SALE, 0)], LEADS)
    found = spark_rows(model(visits, leads))
    assert [r[-1] for r in found] == [1, 0, 1]
    assert_same(found, duck_rows_from_frames(sql, {"sessions": visits.toPandas(), "leads": leads.toPandas()}))
