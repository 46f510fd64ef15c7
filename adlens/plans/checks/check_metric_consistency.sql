WITH outcomes AS (
    SELECT platform, campaign_id,
           unnest(['negative_spend', 'clicks_over_impressions', 'conversions_over_clicks']) AS rule_name,
           unnest([spend < 0, clicks > impressions, conversions > clicks]) AS broken
    FROM ads
    UNION ALL
    SELECT 'facebook', campaign_id, 'reach_over_impressions', reach > impressions FROM facebook_ads
    UNION ALL
    SELECT 'google', campaign_id, 'stale_avg_cpc',
           clicks > 0 AND abs(avg_cpc::DECIMAL(18, 6) * clicks - cost::DECIMAL(28, 6)) > 0.01 * clicks
    FROM google_ads
    UNION ALL
    SELECT 'tiktok', campaign_id, 'funnel_rises',
           greatest(video_watch_25 - video_views, video_watch_50 - video_watch_25,
                    video_watch_75 - video_watch_50, video_watch_100 - video_watch_75) > 0
    FROM tiktok_ads
),
rules AS (
    SELECT platform, unnest(['negative_spend', 'clicks_over_impressions', 'conversions_over_clicks', own]) AS rule_name
    FROM (VALUES ('facebook', 'reach_over_impressions'), ('google', 'stale_avg_cpc'), ('tiktok', 'funnel_rises'))
         known(platform, own)
)
SELECT platform, rule_name, count(campaign_id) AS row_count, count(*) FILTER (broken) AS violations,
       count(DISTINCT campaign_id) FILTER (broken) AS campaigns
FROM rules LEFT JOIN outcomes USING (platform, rule_name)
GROUP BY ALL
