"""Loads, exports and the dashboard refresh: exact round trips and schema refusal."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from adtrail import jobs, schemas
from adtrail.plans import dashboard, reports
from adtrail.sources import ingest
from adtrail.sources.stored import open_table
from adtrail.sources.tables import SchemaMismatch
from tests.helpers import assert_same, duck_rows, spark_rows


def test_ingest_keeps_every_row(spark, odd_dir, scratch_dir):
    src = os.path.join(odd_dir, "sessions.parquet")
    out = ingest.ingest_sessions(spark, src, os.path.join(scratch_dir, "sessions"))
    assert_same(spark_rows(out), spark_rows(spark.read.parquet(src)))
    leads = ingest.ingest_leads(spark, os.path.join(odd_dir, "leads.parquet"),
                                os.path.join(scratch_dir, "leads"))
    assert leads.count() == spark.read.parquet(os.path.join(odd_dir, "leads.parquet")).count()


def test_ingest_ad_spend_tags_platform(spark, odd_dir, scratch_dir):
    out = ingest.ingest_ad_spend(
        spark, [("vk_ads", os.path.join(odd_dir, "vk_ads.parquet")),
                ("ya_ads", os.path.join(odd_dir, "ya_ads.parquet"))],
        os.path.join(scratch_dir, "spend"))
    for name in ["vk_ads", "ya_ads"]:
        raw = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        assert_same(spark_rows(out.where(F.col("platform") == name).drop("platform")),
                    spark_rows(raw))


def test_ingest_refuses_fractional_amount(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad_leads")
    spark.createDataFrame([("v", "1", None, 1.5, None, 142)],
                          "visitor_id string, lead_id string, created_at timestamp_ntz, "
                          "amount double, closing_reason string, status_id bigint") \
        .write.parquet(bad)
    target = os.path.join(scratch_dir, "leads_out")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_leads(spark, bad, target)
    assert not os.path.exists(target)


def test_ingest_refuses_missing_column(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad_sessions")
    spark.createDataFrame([("v", None)], "visitor_id string, visit_date timestamp_ntz") \
        .write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_sessions(spark, bad, os.path.join(scratch_dir, "out"))


@pytest.mark.parametrize("bad", ["amount double", "other bigint"])
@pytest.mark.parametrize("position", [0, 1])
def test_one_bad_file_keeps_the_earlier_table(spark, odd_dir, scratch_dir, bad, position):
    """A file without ``amount`` or with another type, before or after a good one."""
    target = os.path.join(scratch_dir, "target")
    good = spark.read.parquet(os.path.join(odd_dir, "leads.parquet"))
    before = spark_rows(ingest.ingest_leads(spark, os.path.join(odd_dir, "leads.parquet"), target))
    name, kind = bad.split()
    frames = [good, good.withColumn("amount", F.col("amount").cast(kind)).withColumnRenamed(
        "amount", name)]
    files = os.path.join(scratch_dir, "files")
    os.makedirs(files)
    for number, frame in enumerate(frames if position else frames[::-1]):
        frame.toPandas().to_parquet(os.path.join(files, f"{number}.parquet"),
                                    coerce_timestamps="us")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_leads(spark, files, target)
    assert_same(spark_rows(open_table(spark, target)), before)


def test_stored_marts_follow_their_inputs(spark, odd_dir, sf0001, scratch_dir):
    """Reports read the stored mart, and a changed input file rebuilds it."""
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    for name in schemas.INPUT_SCHEMAS:
        shutil.copyfile(os.path.join(odd_dir, f"{name}.parquet"),
                        os.path.join(data, f"{name}.parquet"))
    first = jobs.total_cost_and_revenue(spark, data)
    assert not any("sessions" in file for file in first.inputFiles())
    assert_same(spark_rows(first), duck_rows(reports.TOTAL_COST_AND_REVENUE_SQL, data))
    stored = jobs.last_paid_click(spark, data).inputFiles()
    assert jobs.last_paid_click(spark, data).inputFiles() == stored
    shutil.copyfile(os.path.join(sf0001, "leads.parquet"), os.path.join(data, "leads.parquet"))
    assert_same(spark_rows(jobs.total_cost_and_revenue(spark, data)),
                duck_rows(reports.TOTAL_COST_AND_REVENUE_SQL, data))


def test_dashboard_refresh_writes_every_report(spark, sf0001, scratch_dir):
    summary = {r.table_name: r.rows for r in dashboard.refresh_marketing_dashboard(
        spark, sf0001, scratch_dir).collect()}
    assert summary["last_paid_click"] == jobs.last_paid_click(spark, sf0001).count()
    assert summary["campaign_costs"] == jobs.campaign_costs(spark, sf0001).count()
    assert summary["total_cost_and_revenue"] == 1
    assert len(summary) == 18
    assert spark.sql("SELECT count(*) AS n FROM last_paid_click").first().n == summary[
        "last_paid_click"]
    assert spark.sql("SELECT count(*) AS n FROM campaign_costs").first().n == summary[
        "campaign_costs"]
