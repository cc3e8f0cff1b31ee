"""Spark session construction and the shared working folder.

Jobs that keep state between runs (incremental marts, streams, exported
tables) place it under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir``).  Nothing falls back to a machine-local
temporary folder: on a cluster such a folder would vanish with its executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zoneless timestamps are read as they are,
# adaptive execution re-plans joins and splits skewed partitions at run time,
# and checkpointed intermediates are removed once no plan refers to them.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adtrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as that system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    system, hpath = located(spark, path)
    return system.exists(hpath)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and all parent folders."""
    system, hpath = located(spark, path)
    return system.makeQualified(hpath).toString()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a path below the cluster's shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir`` setting itself, not
    the per-application subfolder Spark creates inside it, so state written by
    one run is found again by the next.  A local session that names none uses
    a ``_checkpoints`` folder in its warehouse folder; on a cluster the setting
    is required, since other machines may not see that folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, *parts) if parts else root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and continue from the copy.

    Used where one intermediate result feeds several branches of a plan: each
    branch then reads the written copy instead of re-running the scans and
    shuffles behind it, and the shortened lineage means a lost executor only
    costs a re-read, not a recomputation.  The folder is the context's
    checkpoint folder; when none is set, one below ``shared_dir`` is named.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark, "adtrail", "lineage"))
    return df.checkpoint(eager=True)
