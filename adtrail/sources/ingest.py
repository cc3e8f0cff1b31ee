"""Typed loads of raw input files into the tables the marts read.

Each load checks the declared schema in every file's footer before any row is
read or written, so a mismatch fails the job with nothing written.  Rows are
copied unchanged: repeats, NULLs and the exact bytes of text stay.  A rerun
replaces an earlier run's output, which stays until the new rows are complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.sources.stored import replace_table
from adtrail.sources.tables import check_files, read_table


def _load(spark: SparkSession, source: str, target: str, declared, name: str) -> DataFrame:
    check_files(spark, source, declared, name)
    return replace_table(read_table(spark, source, declared, name), target)


def ingest_sessions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load visit files into a typed visits table at ``target`` and return it."""
    return _load(spark, source, target, schemas.SESSIONS, "sessions")


def ingest_leads(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the CRM lead export into a typed leads table at ``target`` and return it."""
    return _load(spark, source, target, schemas.LEADS, "leads")


def ingest_ad_spend(spark: SparkSession, sources: list[tuple[str, str]], target: str) -> DataFrame:
    """Load each platform's spend files into one table tagged by platform.

    ``sources`` lists (platform name, path).  Every schema is checked before
    anything is written; records are kept as they are, nothing is summed.
    """
    for platform, path in sources:
        check_files(spark, path, schemas.AD_SPEND, platform)
    typed = [read_table(spark, path, schemas.AD_SPEND, platform).select(
        F.lit(platform).alias("platform"), *schemas.AD_SPEND.fieldNames())
        for platform, path in sources]
    return replace_table(reduce(lambda a, b: a.unionByName(b), typed), target)


INGEST_SESSIONS_SQL = """
SELECT visitor_id, visit_date, landing_page, source, medium, campaign FROM sessions"""
INGEST_LEADS_SQL = """
SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id FROM leads"""
INGEST_AD_SPEND_SQL = """
SELECT 'vk_ads' AS platform, campaign_date, utm_source, utm_medium, utm_campaign, daily_spent
FROM vk_ads
UNION ALL
SELECT 'ya_ads' AS platform, campaign_date, utm_source, utm_medium, utm_campaign, daily_spent
FROM ya_ads"""
