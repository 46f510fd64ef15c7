"""Ad platforms and their export schemas. To support another platform, start by adding an entry here."""

from dataclasses import dataclass

from adlens.schemas import CORE_SCHEMA, Schema


@dataclass(frozen=True)
class Platform:
    """An ad platform and its export schema: required core columns under their source names, then optional ones."""

    name: str
    label: str
    layout: Schema

    @property
    def required(self) -> Schema:
        return dict(list(self.layout.items())[: len(CORE_SCHEMA)])

    @property
    def optional(self) -> Schema:
        return dict(list(self.layout.items())[len(CORE_SCHEMA) :])

    @property
    def header(self) -> str:
        return ",".join(self.layout)

    @property
    def table(self) -> str:
        return f"{self.name}_ads"

    def own_name(self, fact_column: str) -> str:
        """Return the platform's source column name for a fact table column."""
        return dict(zip(CORE_SCHEMA, self.required, strict=True)).get(
            fact_column, fact_column
        )


# Column names and types of each platform's export, in file order.
FACEBOOK = Platform(
    name="facebook",
    label="Facebook",
    layout={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "ad_set_id": "string",
        "ad_set_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": "double",
        "conversions": "bigint",
        "video_views": "bigint",
        "engagement_rate": "double",
        "reach": "bigint",
        "frequency": "double",
    },
)

GOOGLE = Platform(
    name="google",
    label="Google",
    layout={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "ad_group_id": "string",
        "ad_group_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": "double",
        "conversions": "bigint",
        "conversion_value": "double",
        "ctr": "double",
        "avg_cpc": "double",
        "quality_score": "bigint",
        "search_impression_share": "double",
    },
)

TIKTOK = Platform(
    name="tiktok",
    label="TikTok",
    layout={
        "date": "date",
        "campaign_id": "string",
        "campaign_name": "string",
        "adgroup_id": "string",
        "adgroup_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "cost": "double",
        "conversions": "bigint",
        "video_views": "bigint",
        "video_watch_25": "bigint",
        "video_watch_50": "bigint",
        "video_watch_75": "bigint",
        "video_watch_100": "bigint",
        "likes": "bigint",
        "shares": "bigint",
        "comments": "bigint",
    },
)

PLATFORMS = (FACEBOOK, GOOGLE, TIKTOK)
PLATFORM_NAMES = tuple(platform.name for platform in PLATFORMS)

# SQL predicates that select a channel's fact rows. Google brand search campaigns are matched by exact name.
FACEBOOK_FILTER = "platform = 'facebook'"
GOOGLE_FILTER = "platform = 'google'"
TIKTOK_FILTER = "platform = 'tiktok'"
BRAND_SEARCH_FILTER = f"{GOOGLE_FILTER} AND campaign_name = 'Search_Brand_Terms'"
