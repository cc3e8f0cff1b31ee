"""Marts and reports from visits stored by visitor, without a shuffle of those visits.

``adtrail.sources.visitor_history`` keeps visitors with few rows in buckets, where they are
aggregated and joined as they lie.  The few busy visitors take the plans made for hot keys.
No visitor is in both parts, so the parts' results are simply put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.ranking import pick_first
from adtrail.plans.attribution import (
    ATTRIBUTION_COLUMNS, LEAD_COLUMNS, LEAD_ORDER, last_paid_click, latest_paid_visit)
from adtrail.plans.reports import purchases_after_visit
from adtrail.sources.visitor_history import VisitorHistory


def stored_last_paid_click(history: VisitorHistory) -> DataFrame:
    """The attribution mart, ``attribution.last_paid_click``, of all stored batches."""
    visits, leads = history.few_rows()
    latest = latest_paid_visit(visits)
    # With few leads per visitor, all of them can meet the visit.
    met = latest.join(leads, "visitor_id", "left").withColumn(
        "_after", F.coalesce(F.col("created_at") >= F.col("visit_date"), F.lit(False)))
    eligible = met.select("visitor_id", "visit_date", "source", "medium", "campaign", *[
        F.when(F.col("_after"), F.col(c)).alias(c) for c in LEAD_COLUMNS])
    credited = pick_first(eligible, ["visitor_id"], LEAD_ORDER).withColumnsRenamed(
        {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"})
    return credited.select(ATTRIBUTION_COLUMNS).unionByName(last_paid_click(*history.many_rows()))


def stored_purchases_after_visit(history: VisitorHistory) -> DataFrame:
    """The report ``reports.purchases_after_visit`` of all stored batches."""
    parts = [purchases_after_visit(*part) for part in (history.few_rows(), history.many_rows())]
    return parts[0].unionByName(parts[1]).agg(F.sum("purchases_count").alias("purchases_count"))


def disclose_visitors(requests: DataFrame, history: VisitorHistory) -> DataFrame:
    """Everything stored about visitors who ask for it: one row per visit or lead.

    ``requests`` has a visitor_id; ids compare exactly.  ``record`` says what a row is, and
    columns of the other kind are NULL.  Repeated rows are returned as often as they are stored.
    """
    visits, leads = history.of_visitors(requests)
    return visits.select(
        "visitor_id", F.lit("visit").alias("record"), F.col("visit_date").alias("happened_at"),
        "landing_page", "source", "medium", "campaign").unionByName(leads.select(
            "visitor_id", F.lit("lead").alias("record"), F.col("created_at").alias("happened_at"),
            "lead_id", "amount", "closing_reason", "status_id"), allowMissingColumns=True)


DISCLOSE_VISITORS_SQL = """
SELECT visitor_id, 'visit' AS record, visit_date AS happened_at, landing_page, source, medium,
       campaign, NULL AS lead_id, NULL AS amount, NULL AS closing_reason, NULL AS status_id
FROM sessions WHERE visitor_id IN (SELECT visitor_id FROM requests)
UNION ALL
SELECT visitor_id, 'lead', created_at, NULL, NULL, NULL, NULL, lead_id, amount, closing_reason,
       status_id
FROM leads WHERE visitor_id IN (SELECT visitor_id FROM requests)"""
