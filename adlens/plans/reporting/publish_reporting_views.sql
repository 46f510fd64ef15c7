WITH sizes AS (
    SELECT count(DISTINCT (date, platform)) AS v_daily_channel_summary,
           count(DISTINCT (platform, campaign_id, campaign_name)) AS v_campaign_performance,
           v_campaign_performance AS v_campaign_quadrant,
           count(DISTINCT platform) AS v_platform_summary,
           v_platform_summary AS v_allocation_gap,
           count(DISTINCT (week_start, platform)) AS v_weekly_trend,
           count(DISTINCT week_start) AS v_weekly_momentum,
           count(DISTINCT dayofweek(date)) AS v_day_of_week,
           sum(conversions)::BIGINT AS conversions
    FROM ads
)
SELECT view_name, row_count, conversions
FROM (UNPIVOT sizes ON * EXCLUDE (conversions) INTO NAME view_name VALUE row_count)
UNION ALL
SELECT 'v_google_quality_score', count(DISTINCT [quality_score]), sum(conversions)::BIGINT FROM google_ads
UNION ALL
SELECT 'v_tiktok_video_funnel', count(DISTINCT campaign_name), sum(conversions)::BIGINT FROM tiktok_ads
UNION ALL
SELECT 'v_halo_daily', count(*), sum(g_brand_conv)::BIGINT FROM halo_days WHERE tt_rows > 0 AND g_brand_rows > 0
