"""Both marts as stored tables, which reports of any later session read by name.

A stored mart carries a stamp of its input files.  Opening it lists those files again, and
a mart made from other files is rebuilt first, so no report reads a mart older than its inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.expressions import is_purchase
from adtrail.plans.attribution import last_paid_click
from adtrail.plans.history import campaign_funnel_history
from adtrail.plans.marts import campaign_costs
from adtrail.plans.sql_common import MART_CTE, PURCHASE
from adtrail.sources.stored import files_stamp, open_table, replace_table
from adtrail.sources.tables import load_inputs, table_path

# Raise this when the same inputs give other rows than before.
RULES = 1


def _stamp(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    return f"{RULES}:{files_stamp(spark, [table_path(data_dir, name) for name in names])}"


def stored_attribution(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The table ``last_paid_click`` below ``root``, rebuilt if its inputs have changed."""
    path, names = os.path.join(root, "last_paid_click"), ["sessions", "leads"]
    stamp = _stamp(spark, data_dir, names)
    table = open_table(spark, path, stamp)
    if table is None:
        inp = load_inputs(spark, data_dir, *names)
        table = replace_table(last_paid_click(inp.sessions, inp.leads), path, stamp)
    return table


def stored_costs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The table ``campaign_costs`` below ``root``, rebuilt if its inputs have changed."""
    path = os.path.join(root, "campaign_costs")
    stamp = _stamp(spark, data_dir, ["sessions", "leads", "vk_ads", "ya_ads"])
    table = open_table(spark, path, stamp)
    if table is None:
        spend = load_inputs(spark, data_dir, "vk_ads", "ya_ads").spend_tables()
        table = replace_table(
            campaign_costs(stored_attribution(spark, data_dir, root), spend), path, stamp)
    return table


def stored_history(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The table ``campaign_funnel_history`` below ``root``, rebuilt if its inputs have changed."""
    path, names = os.path.join(root, "campaign_funnel_history"), ["sessions", "leads"]
    stamp = _stamp(spark, data_dir, names)
    table = open_table(spark, path, stamp)
    if table is None:
        inp = load_inputs(spark, data_dir, *names)
        table = replace_table(campaign_funnel_history(inp.sessions, inp.leads), path, stamp)
    return table


def store_marts(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Store both marts; return each one's rows, purchases, revenue and cost as read back."""
    stored_attribution(spark, data_dir, root)
    stored_costs(spark, data_dir, root)
    attr = open_table(spark, os.path.join(root, "last_paid_click"))
    costs = open_table(spark, os.path.join(root, "campaign_costs"))
    rows = F.count(F.lit(1)).alias("row_count")
    return attr.agg(
        F.lit("last_paid_click").alias("mart"), rows,
        F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
        F.sum(F.when(is_purchase(), F.col("amount"))).alias("revenue"),
        F.lit(None).cast("long").alias("total_cost"),
    ).unionByName(costs.agg(
        F.lit("campaign_costs").alias("mart"), rows,
        F.coalesce(F.sum("purchases_count"), F.lit(0).cast("long")).alias("purchases"),
        F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("total_cost")))


STORE_MARTS_SQL = "WITH " + MART_CTE + f"""
SELECT 'last_paid_click' AS mart, count(*) AS row_count,
       count(CASE WHEN {PURCHASE} THEN 1 END) AS purchases,
       CAST(sum(CASE WHEN {PURCHASE} THEN amount END) AS BIGINT) AS revenue,
       CAST(NULL AS BIGINT) AS total_cost
FROM attr
UNION ALL
SELECT 'campaign_costs', count(*), CAST(coalesce(sum(purchases_count), 0) AS BIGINT),
       CAST(sum(revenue) AS BIGINT), CAST(sum(total_cost) AS BIGINT)
FROM mart"""
