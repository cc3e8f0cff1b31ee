"""Tables that are replaced as a whole and keep their old rows until the new ones are safe.

A stored table has two folders.  New rows go to the one not in use, through Spark's
overwrite, and one small file appended to ``commits`` then makes it current.  A run that
fails or stops before that leaves the earlier table as it was.  One writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adtrail.session import path_exists

_COMMIT = "number long, folder string, stamp string"


def _last_commit(spark: SparkSession, root: str) -> Row | None:
    commits = os.path.join(root, "commits")
    if not path_exists(spark, commits):
        return None
    return spark.read.schema(_COMMIT).parquet(commits).orderBy(F.desc("number")).first()


def replace_table(rows: DataFrame, root: str, stamp: str = "") -> DataFrame:
    """Make ``rows`` the content of the table at ``root`` and return it as stored.

    ``stamp`` says what the rows were made from; ``open_table`` compares it.
    """
    spark = rows.sparkSession
    last = _last_commit(spark, root)
    number = last.number + 1 if last else 1
    folder = os.path.join(root, "ab"[number % 2])
    # The whole folder is replaced, whatever the session's setting for partitions.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    spark.createDataFrame([(number, os.path.basename(folder), stamp)], _COMMIT).coalesce(
        1).write.mode("append").parquet(os.path.join(root, "commits"))
    return spark.read.schema(rows.schema).parquet(folder)


def open_table(spark: SparkSession, root: str, stamp: str | None = None) -> DataFrame | None:
    """The table at ``root``; None if there is none or it has another ``stamp``."""
    last = _last_commit(spark, root)
    if last is None or (stamp is not None and last.stamp != stamp):
        return None
    return spark.read.parquet(os.path.join(root, last.folder))


def empty_earlier(spark: SparkSession, root: str) -> None:
    """Leave no rows in the folder of the table at ``root`` that isn't in use."""
    last = _last_commit(spark, root)
    earlier = os.path.join(root, "ab".replace(last.folder, ""))
    if path_exists(spark, earlier):
        schema = spark.read.parquet(os.path.join(root, last.folder)).schema
        spark.createDataFrame([], schema).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").parquet(earlier)


def files_stamp(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files of the given tables.

    The binary-file source lists them as rows; their content is not read.
    """
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
              .select("path", "length", "modificationTime") for path in paths]
    every = listed[0]
    for one in listed[1:]:
        every = every.unionByName(one)
    found = every.agg(F.count("*"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"
