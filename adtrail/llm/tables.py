"""Reading tables, and broadcasting derived ones only after a check of their size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when its measured rows stay below this many
# bytes; beyond it the join shuffles.
BROADCAST_BYTES = 48 << 20
BATCH_ROWS = 1000


_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder; also lets Python workers find this package.

    Workers get the folder the package was imported from on their path, for sessions
    started elsewhere.  Clusters without shared folders install the package or ship it.
    Texts are long, so the session's Arrow batches are held to ``BATCH_ROWS`` rows.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if _ROOT not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, _ROOT]))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sized(derived: DataFrame, row_bytes: int | str = 64) -> DataFrame:
    """Mark ``derived`` for broadcast if its rows fit ``BROADCAST_BYTES``.

    ``row_bytes`` is the width of a row, or an SQL expression for it where rows hold
    arrays.  Pass a materialized table: it is measured here and read again by the join.
    A larger table is returned as it is, and the join shuffles both sides.
    """
    total = derived.agg(F.sum(F.expr(str(row_bytes)))).first()[0] or 0
    return F.broadcast(derived) if total <= BROADCAST_BYTES else derived


def class_sample(rows: DataFrame, label: str, per_class: int, key: str) -> DataFrame:
    """About ``per_class`` rows of each non-null label, chosen by a hash of ``key``."""
    rows = rows.where(F.col(label).isNotNull())
    shares = rows.groupBy(label).agg((F.lit(float(per_class)) / F.count("*")).alias("_share"))
    u = F.xxhash64(F.lit(29), key).cast("double") / 2.0**64 + 0.5
    return rows.join(F.broadcast(shares), label).where(u < F.col("_share")).drop("_share")
