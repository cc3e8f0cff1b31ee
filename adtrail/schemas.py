"""Declared schemas of the four raw inputs and the two marts.

All columns are nullable.  Money is in whole currency units (BIGINT); a
fractional amount is a schema error, not something to round.
"""

from pyspark.sql import types as T

SESSIONS = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

LEADS = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

AD_SPEND = T.StructType([
    T.StructField("campaign_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("daily_spent", T.LongType()),
])

# The attribution mart: one row per visitor with a paid visit.
ATTRIBUTION = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.LongType()),
])

# The campaign cost mart: one row per click day and UTM triple.
CAMPAIGN_COSTS = T.StructType([
    T.StructField("visit_date", T.DateType()),
    T.StructField("visitors_count", T.LongType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("leads_count", T.LongType()),
    T.StructField("purchases_count", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("total_cost", T.LongType()),
])

INPUT_SCHEMAS = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}

UTM = ["utm_source", "utm_medium", "utm_campaign"]
CAMPAIGN_KEY = ["visit_date", *UTM]
