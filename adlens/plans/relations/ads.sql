-- Every staged row under common names, with its own ratios and its spend in whole millionths.
SELECT *,
       clicks / nullif(impressions, 0) AS ctr,
       spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa,
       conversions / nullif(clicks, 0) AS cvr,
       (spend::DECIMAL(28, 6) * 1000000)::HUGEINT AS micros,
       date_trunc('week', date)::DATE AS week_start
FROM (
    SELECT 'facebook' AS platform, * RENAME (ad_set_id AS ad_group_id, ad_set_name AS ad_group_name)
    FROM facebook_ads
    UNION ALL BY NAME
    SELECT 'google' AS platform, * EXCLUDE (ctr, avg_cpc) RENAME (cost AS spend)
    FROM google_ads
    UNION ALL BY NAME
    SELECT 'tiktok' AS platform, * RENAME (adgroup_id AS ad_group_id, adgroup_name AS ad_group_name, cost AS spend)
    FROM tiktok_ads
)
