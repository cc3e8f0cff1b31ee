"""Visits stored by visitor: equal results, no shuffle of visits, few files for few visitors."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from adtrail.plans import attribution, by_visitor, reports
from adtrail.sources import load_inputs
from adtrail.sources.visitor_history import BUCKET_ROWS, VisitorHistory, buckets_for
from tests.helpers import assert_same, duck_rows, spark_rows


def fill(spark, data_dir, root, busy_rows, order=(2, 0, 1, 0)):
    """Store a folder's visits and leads in three batches, one of them twice."""
    history = VisitorHistory(spark, root, buckets=4, busy_rows=busy_rows)
    inputs = load_inputs(spark, data_dir, "sessions", "leads")
    for part in order:
        history.add(part, *[table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) == part)
                            for table in (inputs.sessions, inputs.leads)])
    return history


@pytest.mark.parametrize("busy_rows", [5, 1_000_000])
def test_history_equals_the_raw_tables(spark, odd_dir, scratch_dir, busy_rows):
    """With a low limit, visitors turn busy in a first batch, in a later one or never."""
    history = fill(spark, odd_dir, scratch_dir, busy_rows)
    inputs = load_inputs(spark, odd_dir, "sessions", "leads")
    for number, raw in enumerate([inputs.sessions, inputs.leads]):
        stored = history.few_rows()[number].unionByName(history.many_rows()[number])
        assert_same(spark_rows(stored.select(raw.columns)), spark_rows(raw))
    assert_same(spark_rows(by_visitor.stored_last_paid_click(history)),
                duck_rows(attribution.LAST_PAID_CLICK_SQL, odd_dir))
    assert_same(spark_rows(by_visitor.stored_purchases_after_visit(history)),
                duck_rows(reports.PURCHASES_AFTER_VISIT_SQL, odd_dir))


def below_shuffles(plan: str) -> str:
    """The lines of a plan that lie below a shuffle by hash."""
    depth, found = None, []
    for line in plan.splitlines():
        indent = len(re.match(r"[\s:+\-]*", line)[0])
        if depth is not None and indent > depth:
            found.append(line)
        else:
            depth = indent if "Exchange hashpartitioning" in line else None
    return "\n".join(found)


def test_visits_in_buckets_are_not_shuffled(spark, sf0001, scratch_dir):
    fill(spark, sf0001, scratch_dir, 1_000_000, order=(0, 1))
    history = VisitorHistory(spark, scratch_dir)
    assert history.buckets == 4
    for result in (by_visitor.stored_last_paid_click(history),
                   by_visitor.stored_purchases_after_visit(history)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan
        assert "adtrail_sessions" not in below_shuffles(plan)
        assert "adtrail_leads" not in below_shuffles(plan)


def test_search_opens_only_the_visitors_buckets(spark, sf0001, scratch_dir):
    history = fill(spark, sf0001, scratch_dir, 1_000_000, order=(0, 1, 2))
    visitor = load_inputs(spark, sf0001, "leads").leads.where(
        "visitor_id IS NOT NULL").select("visitor_id").limit(1).collect()
    asked = spark.createDataFrame(visitor, "visitor_id string")
    before = spark_rows(by_visitor.disclose_visitors(asked, history))
    assert before
    requests = f"WITH requests AS (SELECT '{visitor[0].visitor_id}' AS visitor_id)"
    assert_same(before, duck_rows(requests + by_visitor.DISCLOSE_VISITORS_SQL, sf0001))
    bucket = spark.createDataFrame(visitor, "visitor_id string").select(
        F.pmod(F.hash("visitor_id"), F.lit(4))).first()[0]
    # Deliberately damaged for this test: every file of the other buckets.
    for path in glob.glob(os.path.join(scratch_dir, "by_visitor", "*", "*", "part-*")):
        if f"_{bucket:05d}." not in path:
            with open(path, "wb") as file:
                file.write(b"damaged")
    assert_same(spark_rows(by_visitor.disclose_visitors(asked, history)), before)


def test_buckets_keep_their_size_for_larger_tables():
    for rows in (0, 3_000_000, 140_000_000, 10**10):
        assert rows / buckets_for(rows) <= BUCKET_ROWS
    assert buckets_for(1000) == 8


def test_visitors_are_counted_in_many_tasks(spark, sf0001, scratch_dir):
    history = VisitorHistory(spark, scratch_dir, buckets=4)
    inputs = load_inputs(spark, sf0001, "sessions", "leads")
    context, settings = spark.sparkContext, {"spark.sql.shuffle.partitions": "7",
                                             "spark.sql.adaptive.enabled": "false",
                                             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        context.setJobGroup("count visitors", "count visitors")
        history._find_busy(0, [inputs.sessions, inputs.leads])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("count visitors")
              for stage in tracker.getJobInfo(job).stageIds]
    assert 7 in [stage.numTasks for stage in stages if stage]
