"""Typed scans of the four raw inputs.

Each table is one Parquet dataset (a file or a folder of files) named after
the table inside a data folder.  A scan checks the file schema against the
declared one before any data is read and then projects the declared columns
in declared order, so later column pruning reaches the Parquet reader.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail import schemas
from adtrail.session import path_exists


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or has another type."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or typed differently."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    """Locate table ``name`` in ``data_dir`` as ``name.parquet`` or ``name/``."""
    folder = os.path.join(data_dir, name)
    if path_exists(SparkSession.active(), folder):
        return folder
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, declared: T.StructType,
               name: str | None = None) -> DataFrame:
    """Scan a Parquet dataset, check it against ``declared``, keep declared columns."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name or path)
    return df.select(*[field.name for field in declared.fields])


def check_files(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Check the schema of every file of a Parquet dataset, not only of one.

    Files are opened a few at a time through Spark, which reads nothing but their footers.
    """
    files = [unquote(file) for file in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(schema, declared, f"{name} ({file})")


@dataclass(frozen=True)
class Inputs:
    """Raw inputs of the workload as typed DataFrames; those not asked for are None."""

    sessions: DataFrame | None = None
    leads: DataFrame | None = None
    vk_ads: DataFrame | None = None
    ya_ads: DataFrame | None = None

    def spend_tables(self) -> list[tuple[str, DataFrame]]:
        """Spend tables in precedence order: the first platform's total wins."""
        return [("vk_ads", self.vk_ads), ("ya_ads", self.ya_ads)]


def load_inputs(spark: SparkSession, data_dir: str, *names: str) -> Inputs:
    """Scan the named inputs from ``data_dir``, or all four when none is named."""
    tables = {
        name: read_table(spark, table_path(data_dir, name), schemas.INPUT_SCHEMAS[name], name)
        for name in names or schemas.INPUT_SCHEMAS
    }
    return Inputs(**tables)
