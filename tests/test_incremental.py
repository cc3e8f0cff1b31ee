"""Incremental jobs equal a full rebuild, whatever the batch split, order and reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.plans import  reports
from tests.helpers import assert_same, spark_rows


def part(df: DataFrame, i: int, n: int) -> DataFrame:
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == i)


@pytest.fixture(scope="module")
def inp(spark, odd_dir):
    from adtrail.sources import load_inputs
    return load_inputs(spark, odd_dir)


def test_folders_with_one_last_name_stay_apart(spark, inp, scratch_dir):
    for parent, i in [("a", 0), ("b", 1)]:
        folder = os.path.join(scratch_dir, parent, "day")
        visits = part(inp.sessions, i, 2)
        visits.coalesce(1).write.parquet(os.path.join(folder, "sessions.parquet"))
        assert_same(spark_rows(jobs.stream_daily_visits_by_channel(spark, folder)),
                    spark_rows(reports.daily_visits_by_channel(visits)))


def _write_files(df: DataFrame, folder: str, pieces: list[int], n: int) -> None:
    for i in pieces:
        part(df, i, n).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"p{i}"))


def _stream_input(root: str, name: str) -> str:
    return os.path.join(root, "in", name)
