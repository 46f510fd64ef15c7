WITH reports AS (
    SELECT date, 'facebook' AS platform, campaign_id, ad_set_id AS ad_group_id, spend, conversions,
           row_number() OVER (PARTITION BY whole) > 1 AS surplus FROM facebook_ads whole
    UNION ALL
    SELECT date, 'google', campaign_id, ad_group_id, cost, conversions,
           row_number() OVER (PARTITION BY whole) > 1 FROM google_ads whole
    UNION ALL
    SELECT date, 'tiktok', campaign_id, adgroup_id, cost, conversions,
           row_number() OVER (PARTITION BY whole) > 1 FROM tiktok_ads whole
)
SELECT date, platform, campaign_id, ad_group_id, count(*) AS row_count,
       count(*) FILTER (NOT surplus) AS distinct_rows,
       if(distinct_rows = 1, 'copy', 'conflict') AS kind,
       sum(if(surplus, spend, 0)) AS excess_spend,
       sum(if(surplus, conversions, 0))::BIGINT AS excess_conversions
FROM reports
GROUP BY date, platform, campaign_id, ad_group_id
HAVING count(*) > 1
