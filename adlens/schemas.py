"""Explicit schemas, as ordered mappings from column name to SQL type. Schema inference is not used."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Columns that every platform must report per ad group and day, using the fact table's names.
CORE_SCHEMA: Schema = {
    "date": "date",
    "campaign_id": "string",
    "campaign_name": "string",
    "ad_group_id": "string",
    "ad_group_name": "string",
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": "double",
    "conversions": "bigint",
}

# Columns that only some platforms report. They are null in the fact table for the other platforms.
PLATFORM_SPECIFIC_SCHEMA: Schema = {
    "video_views": "bigint",
    "engagement_rate": "double",
    "reach": "bigint",
    "frequency": "double",
    "conversion_value": "double",
    "quality_score": "bigint",
    "search_impression_share": "double",
    "video_watch_25": "bigint",
    "video_watch_50": "bigint",
    "video_watch_75": "bigint",
    "video_watch_100": "bigint",
    "likes": "bigint",
    "shares": "bigint",
    "comments": "bigint",
}

DELIVERY_METRICS = ("impressions", "clicks", "spend", "conversions")
RATIO_METRICS = ("ctr", "cpc", "cpa", "cvr")

COMMON_SCHEMA: Schema = {
    "date": "date",
    "platform": "string",
    **CORE_SCHEMA,
    **dict.fromkeys(RATIO_METRICS, "double"),
}
FACT_SCHEMA: Schema = {**COMMON_SCHEMA, **PLATFORM_SPECIFIC_SCHEMA}

# IDs are unique only within their parent, and names can change, so each level has a composite key.
CAMPAIGN_KEY = ("platform", "campaign_id")
NAMED_CAMPAIGN_KEY = (*CAMPAIGN_KEY, "campaign_name")
AD_GROUP_KEY = (*CAMPAIGN_KEY, "ad_group_id")
FACT_GRAIN = ("date", *AD_GROUP_KEY)

EXPORT_FILES_SCHEMA: Schema = {
    "file_id": "bigint",
    "platform": "string",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}

RESTATEMENTS_SCHEMA: Schema = {
    "restatement_id": "bigint",
    "received_at": "timestamp_ntz",
    "platform": "string",
    **CORE_SCHEMA,
}

CPA_TARGETS_SCHEMA: Schema = {
    "platform": "string",
    "campaign_id": "string",
    "target_cpa": "double",
}

BUDGET_SCENARIOS_SCHEMA: Schema = {
    "scenario": "string",
    "source_level": "string",
    "source_value": "string",
    "target_level": "string",
    "target_value": "string",
    "fraction": "double",
    "cpa_degradation": "double",
}

REGIONAL_DAILY_SCHEMA: Schema = {
    "date": "date",
    "platform": "string",
    "campaign_id": "string",
    "campaign_name": "string",
    "region": "string",
    **{name: CORE_SCHEMA[name] for name in DELIVERY_METRICS},
}

HOLDOUT_TESTS_SCHEMA: Schema = {
    "test_id": "bigint",
    "platform": "string",
    "start_date": "date",
    "regions": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
