"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the four inputs as ``sessions.parquet``,
``leads.parquet``, ``vk_ads.parquet`` and ``ya_ads.parquet`` (files or
folders).  Every job covers the whole of its inputs.  Reports on the marts read them
as stored tables, which are rebuilt first when an input file has changed.  Some jobs
compute shared intermediates while the plan is built; what remains is lazy.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.plans import (
    analysis, approximate, attribution, audience, conversions, dashboard, history, journeys, markov, marts,
    propensity, quality, reach, reports, stored_marts, traffic)
from adtrail.session import full_path, shared_dir
from adtrail.sources import export, ingest
from adtrail.sources.tables import load_inputs, table_path
from adtrail.streaming import streams


def _attr(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_marts.stored_attribution(spark, data_dir, _out(spark, data_dir, "marts"))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_marts.stored_costs(spark, data_dir, _out(spark, data_dir, "marts"))


def store_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_marts.store_marts(spark, data_dir, _out(spark, data_dir, "marts"))


def last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr(spark, data_dir).orderBy(*attribution.attribution_display())


def campaign_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir).orderBy(*marts.cost_display())


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.campaign_funnel(_attr(spark, data_dir))


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_ad_spend(load_inputs(spark, data_dir).spend_tables())


def top_paid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.top_paid_clicks(_attr(spark, data_dir))


def top_campaigns_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_campaigns_by_revenue(_mart(spark, data_dir))


def campaign_costs_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.campaign_costs_for_period(_mart(spark, data_dir))


def first_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return attribution.first_paid_click(inp.sessions, inp.leads)


def lead_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return attribution.lead_touch_attribution(inp.sessions, inp.leads)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_inputs(spark, data_dir, "sessions").sessions


def daily_visits_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_visits_by_channel(_sessions(spark, data_dir))


def monthly_paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_paid_visits(_sessions(spark, data_dir))


def monthly_organic_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_organic_visits(_sessions(spark, data_dir))


def unit_economics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_economics_by_source(_mart(spark, data_dir))


def monthly_unit_economics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_unit_economics_by_source(_mart(spark, data_dir))


def total_cost_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_cost_and_revenue(_mart(spark, data_dir))


def unit_economics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unit_economics_overall(_mart(spark, data_dir))


def attributed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attributed_funnel(_mart(spark, data_dir))


def daily_spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_spend_by_source(_mart(spark, data_dir))


def daily_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue_by_source(_mart(spark, data_dir))


def monthly_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_roi(_mart(spark, data_dir))


def monthly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_purchases(_mart(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return reports.conversion_rates(inp.sessions, inp.leads)


def purchases_after_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return reports.purchases_after_visit(inp.sessions, inp.leads)


def registered_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return reports.registered_leads(inp.sessions, inp.leads)


def time_to_purchase_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_to_purchase_p90(_attr(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.campaign_performance(_mart(spark, data_dir))


def monthly_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.monthly_campaign_summary(_mart(spark, data_dir))


def source_spend_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.source_spend_share_by_month(_mart(spark, data_dir))


def cumulative_spend_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.cumulative_spend_and_revenue(_mart(spark, data_dir))


def time_to_lead_percentiles_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.time_to_lead_percentiles_by_source(_attr(spark, data_dir))


def time_to_purchase_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.time_to_purchase_by_campaign(_attr(spark, data_dir))


def lead_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.lead_status_breakdown(load_inputs(spark, data_dir, "leads").leads)


def purchase_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.purchase_amount_percentiles(load_inputs(spark, data_dir, "leads").leads)


def click_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.click_cohort_revenue(_attr(spark, data_dir))


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "leads")
    return analysis.attribution_coverage(_attr(spark, data_dir), inp.leads)


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.daily_unique_visitors(_sessions(spark, data_dir))


def visits_by_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.visits_by_source_medium(_sessions(spark, data_dir))


def new_vs_returning_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.new_vs_returning_visits(_sessions(spark, data_dir))


def visits_per_visitor_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.visits_per_visitor_distribution(_sessions(spark, data_dir))


def top_visitors_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_visitors_by_visits(_sessions(spark, data_dir))


def orphan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return quality.orphan_leads(inp.sessions, inp.leads)


def lead_attribution_status(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return quality.lead_attribution_status(inp.sessions, inp.leads, _attr(spark, data_dir))


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "vk_ads", "ya_ads")
    return quality.unattributed_spend(marts.daily_ad_spend(inp.spend_tables()), _mart(spark, data_dir))


def platform_spend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "vk_ads", "ya_ads")
    return quality.platform_spend_conflicts(marts.daily_ad_spend(inp.spend_tables()), _mart(spark, data_dir))


def spend_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spend_without_revenue(_mart(spark, data_dir))


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "vk_ads", "ya_ads")
    return quality.tag_variants([
        ("sessions", inp.sessions, ["source", "medium", "campaign"]),
        ("vk_ads", inp.vk_ads, ["utm_source", "utm_medium", "utm_campaign"]),
        ("ya_ads", inp.ya_ads, ["utm_source", "utm_medium", "utm_campaign"])])


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir)
    return quality.input_quality_report(inp.sessions, inp.leads, inp.spend_tables())


def approx_monthly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_monthly_unique_visitors(_sessions(spark, data_dir))


def approx_daily_unique_visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_unique_visitors_by_source(_sessions(spark, data_dir))


def approx_time_to_purchase_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_time_to_purchase_p90(_attr(spark, data_dir))


def approx_purchase_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_purchase_amount_quantiles(_attr(spark, data_dir))


def approx_top_campaigns_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_campaigns_by_visits(_sessions(spark, data_dir))


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for a data folder's written tables, below the shared folder.

    Its name holds a digest of the full path: folders that share a last name stay apart.
    """
    digest = hashlib.sha256(full_path(spark, data_dir).encode()).hexdigest()[:16]
    label = f"{os.path.basename(os.path.normpath(data_dir))}-{digest}"
    return shared_dir(spark, "adtrail", label, *parts)


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_sessions(spark, table_path(data_dir, "sessions"),
                                  _out(spark, data_dir, "ingested", "sessions"))


def ingest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_leads(spark, table_path(data_dir, "leads"),
                               _out(spark, data_dir, "ingested", "leads"))


def ingest_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_ad_spend(
        spark, [("vk_ads", table_path(data_dir, "vk_ads")), ("ya_ads", table_path(data_dir, "ya_ads"))],
        _out(spark, data_dir, "ingested", "ad_spend"))


def export_attribution_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_attribution_csv(spark, _attr(spark, data_dir),
                                         _out(spark, data_dir, "exports", "attribution_csv"))


def export_campaign_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_campaign_csv(spark, _mart(spark, data_dir),
                                      _out(spark, data_dir, "exports", "campaign_csv"))


def refresh_marketing_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.refresh_marketing_dashboard(spark, data_dir,
                                                 _out(spark, data_dir, "dashboard"))


# Streaming jobs keep their checkpoint and state in a stable folder per data
# folder, so running a job again resumes it instead of starting over.
STREAM_STATE_VERSION = "v4"


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return _out(spark, data_dir, "streams", STREAM_STATE_VERSION, name)


def stream_daily_visits_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_daily_visits_by_channel(
        spark, table_path(data_dir, "sessions"),
        _stream_dir(spark, data_dir, "daily_visits_by_channel"))


def stream_monthly_paid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_monthly_paid_visits(
        spark, table_path(data_dir, "sessions"),
        _stream_dir(spark, data_dir, "monthly_paid_visits"))


def stream_daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_daily_ad_spend(
        spark, [("vk_ads", table_path(data_dir, "vk_ads")), ("ya_ads", table_path(data_dir, "ya_ads"))],
        _stream_dir(spark, data_dir, "daily_ad_spend"))


def stream_last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_last_paid_click(
        spark, table_path(data_dir, "sessions"), table_path(data_dir, "leads"),
        _stream_dir(spark, data_dir, "last_paid_click"))


def stream_campaign_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_campaign_costs(
        spark, {name: table_path(data_dir, name)
                for name in ["sessions", "leads", "vk_ads", "ya_ads"]},
        _stream_dir(spark, data_dir, "campaign_costs"))


def stream_purchases_after_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_purchases_after_visit(
        spark, table_path(data_dir, "sessions"), table_path(data_dir, "leads"),
        _stream_dir(spark, data_dir, "purchases_after_visit"))


def linear_paid_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return attribution.linear_paid_attribution(inp.sessions, inp.leads)


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return attribution.time_decay_attribution(inp.sessions, inp.leads)


def lead_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return propensity.lead_purchase_propensity(inp.sessions, inp.leads)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return markov.markov_channel_attribution(spark, inp.sessions, inp.leads)


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return attribution.position_based_attribution(inp.sessions, inp.leads)


def weekly_campaign_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.weekly_campaign_costs(_mart(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return analysis.attribution_model_comparison(
        _attr(spark, data_dir), attribution.first_paid_click(inp.sessions, inp.leads),
        attribution.lead_touch_attribution(inp.sessions, inp.leads),
        attribution.linear_paid_attribution(inp.sessions, inp.leads))


def campaign_funnel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign results with the days on which they stood, from the stored history."""
    return stored_marts.stored_history(spark, data_dir, _out(spark, data_dir, "marts"))


def closed_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """June 2023's campaign results as known at its end, beside today's.

    Both are read from the stored history, so no attribution is computed again.
    """
    told = campaign_funnel_history(spark, data_dir)
    return analysis.closed_month_restatement(
        history.funnel_as_of(told, date(2023, 6, 30)),
        told.where(F.col("valid_to").isNull()), date(2023, 6, 1))


def unique_visitors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach.unique_visitors_by_period(reach.returns_by_day(_sessions(spark, data_dir)))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.campaign_audience_overlap(_sessions(spark, data_dir))


def purchase_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return journeys.purchase_channel_paths(inp.sessions, inp.leads)


def export_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales with their click ids for the ad platforms; return the written rows."""
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return export.export_click_conversions(
        conversions.click_conversions(inp.sessions, inp.leads),
        _out(spark, data_dir, "exports", "click_conversions"))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return journeys.landing_page_performance(inp.sessions, inp.leads)


def weekly_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.weekly_visitor_retention(_sessions(spark, data_dir))


def visitor_channel_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = load_inputs(spark, data_dir, "sessions", "leads")
    return journeys.visitor_channel_paths_by_day(inp.sessions, inp.leads)
