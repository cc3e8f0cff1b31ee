"""Visits and leads stored by visitor, so that jobs per visitor need no shuffle of visits.

Both tables are bucketed by visitor id with the same number of buckets: Spark aggregates and
joins them where they lie, and a search for a few visitors opens only their buckets.  Each
arriving batch is a partition of its own; only its rows are shuffled, and adding it again
replaces it.

A tracker's fallback id may hold a third of all rows, which would all lie in one bucket.  Rows
of such busy visitors, and rows without an id, are stored as they come.  The list of busy
visitors holds at most one id per ``busy_rows`` stored rows and is broadcast.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.session import full_path, path_exists

TABLES = ["sessions", "leads"]
# Up to this many visitors are searched for by name, which opens only their buckets.
NAMED_VISITORS = 1000
# Rows of a bucket: some fifty megabytes.
BUCKET_ROWS = 500_000


def buckets_for(rows: int) -> int:
    """How many buckets a history needs that is expected to hold ``rows`` visits and leads."""
    return max(8, -(-rows // BUCKET_ROWS))


class VisitorHistory:
    """Visits and leads below ``root``; one writer at a time.

    ``buckets`` counts when the folder is new: ``buckets_for`` tells how many the expected
    table needs so that a bucket fits a task.  ``busy_rows`` is the number of visits and leads
    beyond which a visitor's rows no longer go to the buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64,
                 busy_rows: int = 1_000_000):
        self.spark, self.root, self.busy_rows = spark, full_path(spark, root), busy_rows
        layout = self._path("layout")
        if not path_exists(spark, os.path.join(layout, "_SUCCESS")):
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode(
                "overwrite").parquet(layout)
        self.buckets = spark.read.parquet(layout).first().buckets
        digest = hashlib.sha256(self.root.encode()).hexdigest()[:16]
        self._names = {name: f"adtrail_{name}_{digest}" for name in TABLES}
        for name in TABLES:
            self._register(name)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _register(self, name: str) -> None:
        """Tell the session's catalog about the bucketed table and the batches it has."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                            for f in schemas.INPUT_SCHEMAS[name])
        table, folder = self._names[name], self._path("by_visitor", name)
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} ({columns}, batch bigint)
            USING parquet PARTITIONED BY (batch)
            CLUSTERED BY (visitor_id) SORTED BY (visitor_id) INTO {self.buckets} BUCKETS
            LOCATION '{folder}'""")
        if path_exists(self.spark, folder):
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _busy(self) -> DataFrame:
        """Busy visitors; ``bucketed`` marks those who had rows in a bucket before."""
        schema = "visitor_id string, bucketed boolean"
        path = self._path("busy_visitors")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).groupBy("visitor_id").agg(
            F.max("bucketed").alias("bucketed"))

    def _find_busy(self, batch: int, arrived: list[DataFrame]) -> None:
        """Add visitors to the busy list whose rows, with those of the batch, are too many."""
        def rows_per_visitor(tables: list[DataFrame], name: str) -> DataFrame:
            ids = [table.select("visitor_id").where("visitor_id IS NOT NULL") for table in tables]
            return ids[0].unionByName(ids[1]).groupBy("visitor_id").agg(F.count("*").alias(name))

        stored = [self.spark.table(table).where(F.col("batch") != batch)
                  for table in self._names.values()]
        counts = rows_per_visitor(arrived, "_new").join(
            rows_per_visitor(stored, "_old"), "visitor_id", "left")
        # Only the few rows found go to one task; the counts stay spread.
        counts.where(F.col("_new") + F.coalesce("_old", F.lit(0)) > self.busy_rows).select(
            "visitor_id", F.col("_old").isNotNull().alias("bucketed")).repartition(1).write.mode(
            "append").parquet(self._path("busy_visitors"))

    def add(self, batch: int, sessions: DataFrame, leads: DataFrame) -> None:
        """Store the visits and leads of a batch, in place of what it held before.

        Call this again after a run that stopped half-way.
        """
        arrived = {"sessions": sessions, "leads": leads}
        self._find_busy(batch, [sessions, leads])
        busy = self._busy()
        for name, rows in arrived.items():
            rows = rows.select(schemas.INPUT_SCHEMAS[name].fieldNames())
            by_visitor = rows.where("visitor_id IS NOT NULL").join(
                F.broadcast(busy), "visitor_id", "left_anti").select(rows.columns)
            self.spark.sql(
                f"INSERT OVERWRITE {self._names[name]} PARTITION (batch = {int(batch)}) "
                "SELECT * FROM {rows}", rows=by_visitor.repartition(self.buckets, "visitor_id"))
            others = rows.join(F.broadcast(busy), "visitor_id", "left_semi").select(
                rows.columns).unionByName(rows.where("visitor_id IS NULL"))
            others.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                self._path("as_arrived", name, f"batch={int(batch)}"))

    def few_rows(self) -> tuple[DataFrame, DataFrame]:
        """Visits and leads of all visitors but the busy ones, partitioned by visitor."""
        busy = F.broadcast(self._busy())
        return tuple(self.spark.table(self._names[name]).drop("batch").join(
            busy, "visitor_id", "left_anti") for name in TABLES)

    def many_rows(self) -> tuple[DataFrame, DataFrame]:
        """Visits and leads of busy visitors and those without a visitor, in no order."""
        early = self._busy().where("bucketed")
        any_early = not early.isEmpty()
        found = []
        for name in TABLES:
            schema = schemas.INPUT_SCHEMAS[name]
            path = self._path("as_arrived", name)
            rows = self.spark.read.schema(schema).parquet(path).select(schema.fieldNames()) \
                if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
            if any_early:
                rows = rows.unionByName(self.spark.table(self._names[name]).drop("batch").join(
                    F.broadcast(early), "visitor_id", "left_semi"))
            found.append(rows)
        return tuple(found)

    def of_visitors(self, visitors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All visits and leads of the given visitors (visitor_id; ids compare exactly)."""
        wanted = visitors.select("visitor_id").where("visitor_id IS NOT NULL").distinct()
        names = [row.visitor_id for row in wanted.limit(NAMED_VISITORS + 1).collect()]
        if len(names) <= NAMED_VISITORS:
            def pick(rows: DataFrame) -> DataFrame:
                return rows.where(F.col("visitor_id").isin(names))
        else:
            def pick(rows: DataFrame) -> DataFrame:
                return rows.join(wanted, "visitor_id", "left_semi")
        return tuple(pick(few).unionByName(pick(many))
                     for few, many in zip(self.few_rows(), self.many_rows()))
