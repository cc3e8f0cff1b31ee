"""End-to-end dashboard refresh.

Loads the four inputs, rebuilds both marts as tables, then recomputes every
dashboard report from those tables and writes each one.  Writing the marts
first cuts the lineage: every report reads the stored mart instead of
re-running attribution, and a lost executor costs one report, not the chain.
The stored marts are also published as the session's temporary views
``last_paid_click`` and ``campaign_costs``, so ad-hoc SQL can read them by name.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.plans import attribution, marts, reports
from adtrail.sources.tables import load_inputs


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def dashboard_reports(sessions: DataFrame, leads: DataFrame, attr: DataFrame,
                      mart: DataFrame) -> dict[str, DataFrame]:
    """Every report of the dashboard, keyed by table name."""
    return {
        "daily_visits_by_channel": reports.daily_visits_by_channel(sessions),
        "monthly_paid_visits": reports.monthly_paid_visits(sessions),
        "monthly_organic_visits": reports.monthly_organic_visits(sessions),
        "unit_economics_by_source": reports.unit_economics_by_source(mart),
        "total_cost_and_revenue": reports.total_cost_and_revenue(mart),
        "conversion_rates": reports.conversion_rates(sessions, leads),
        "unit_economics_overall": reports.unit_economics_overall(mart),
        "purchases_after_visit": reports.purchases_after_visit(sessions, leads),
        "registered_leads": reports.registered_leads(sessions, leads),
        "attributed_funnel": reports.attributed_funnel(mart),
        "daily_spend_by_source": reports.daily_spend_by_source(mart),
        "monthly_roi": reports.monthly_roi(mart),
        "monthly_purchases": reports.monthly_purchases(mart),
        "time_to_purchase_p90": reports.time_to_purchase_p90(attr),
        "daily_revenue_by_source": reports.daily_revenue_by_source(mart),
        "monthly_unit_economics_by_source": reports.monthly_unit_economics_by_source(mart),
    }


def refresh_marketing_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rebuild the marts and all reports under ``out_dir``; return (table, path, rows)."""
    inp = load_inputs(spark, data_dir)
    attr_path = os.path.join(out_dir, "marts", "last_paid_click")
    _write(attribution.last_paid_click(inp.sessions, inp.leads), attr_path)
    attr = spark.read.schema(schemas.ATTRIBUTION).parquet(attr_path)

    mart_path = os.path.join(out_dir, "marts", "campaign_costs")
    _write(marts.campaign_costs(attr, inp.spend_tables()), mart_path)
    mart = spark.read.schema(schemas.CAMPAIGN_COSTS).parquet(mart_path)

    attr.createOrReplaceTempView("last_paid_click")
    mart.createOrReplaceTempView("campaign_costs")

    written = [("last_paid_click", attr_path), ("campaign_costs", mart_path)]
    for name, df in dashboard_reports(inp.sessions, inp.leads, attr, mart).items():
        path = os.path.join(out_dir, "reports", name)
        _write(df, path)
        written.append((name, path))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
        for name, path in written]
    return reduce(lambda a, b: a.unionByName(b), counts)
