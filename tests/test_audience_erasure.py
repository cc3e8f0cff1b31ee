"""Shared audiences and the erasure of visitors, on rows made up for the tests and odd rows."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from adtrail import schemas
from adtrail.plans import audience
from adtrail.plans.attribution import last_paid_click
from adtrail.plans.marts import campaign_costs
from tests.helpers import assert_same, duck_rows_from_frames, spark_rows

NOON = datetime.datetime(2023, 6, 1, 12)


@pytest.mark.parametrize("block", [3, 500])
def test_wide_visitors_count_in_every_pair(spark, block):
    """Two ids reach all campaigns, so each pair shares them and some share others too."""
    rng = random.Random(4)
    ads = [(s, m, f"c{k}") for s in ("vk", "ya", "Ya") for m in ("cpc", "cpm") for k in range(4)]
    rows = [(who, NOON, None, *ad) for who in ("bot", "none") for ad in ads]
    rows += [(f"v{rng.randrange(30)}", NOON, None, *rng.choice(ads)) for _ in range(80)]
    rows += [("v1", NOON, None, None, "cpc", "c1"), ("v1", NOON, None, "vk", "organic", "c1")]
    visits = spark.createDataFrame(rows, schemas.SESSIONS)
    found = spark_rows(audience.campaign_audience_overlap(visits, block))
    assert len(found) == 24 * 23 / 2
    assert_same(found, duck_rows_from_frames(
        audience.CAMPAIGN_AUDIENCE_OVERLAP_SQL, {"sessions": visits.toPandas()}))


def test_one_shared_fallback_id_makes_no_pair(spark):
    rows = [("bot", NOON, None, "vk", "cpc", f"c{k}") for k in range(50)]
    rows += [(who, NOON, None, "vk", "cpc", f"c{k}") for who in ("a", "b") for k in (7, 8)]
    found = audience.campaign_audience_overlap(spark.createDataFrame(rows, schemas.SESSIONS))
    assert spark_rows(found) == [("vk", "cpc", "c7", "vk", "cpc", "c8", 3, 3, 3)]
