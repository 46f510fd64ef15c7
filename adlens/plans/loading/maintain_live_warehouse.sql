WITH appended AS (
    FROM ads
    UNION ALL BY NAME
    SELECT *, if(platform = 'google', NULL, try_cast(fields[10] AS BIGINT)) AS video_views,
           if(platform = 'google', try_cast(fields[10] AS DOUBLE), NULL) AS conversion_value
    FROM good_lines
),
agreed AS (
    SELECT date, platform, campaign_id, ad_group_id,
           if(count(DISTINCT video_views) = 1, max(video_views), NULL) AS video_views,
           if(count(DISTINCT conversion_value) = 1, max(conversion_value), NULL) AS conversion_value
    FROM appended GROUP BY ALL
),
corrected AS (
    FROM appended ANTI JOIN ad_restatements USING (date, platform, campaign_id, ad_group_id)
    UNION ALL BY NAME
    FROM standing_restatements LEFT JOIN agreed USING (date, platform, campaign_id, ad_group_id)
),
stages AS (
    SELECT 'built' AS stage, * FROM ads
    UNION ALL BY NAME SELECT 'appended' AS stage, * FROM appended
    UNION ALL BY NAME SELECT unnest(['corrected', 'rebuilt']) AS stage, * FROM corrected
)
SELECT stage, date, platform, count(*) AS row_count, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend::DECIMAL(28, 6))::DOUBLE AS spend,
       sum(conversions)::BIGINT AS conversions,
       sum(spend::DECIMAL(28, 6))::DOUBLE / nullif(sum(conversions), 0) AS cpa,
       sum(video_views)::BIGINT AS video_views, sum(conversion_value) AS conversion_value
FROM stages
GROUP BY ALL
