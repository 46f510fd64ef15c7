WITH nodes AS (
    SELECT 3 - bit_count(grouping(platform, campaign_id, ad_group_id)) AS depth, platform, campaign_id, ad_group_id,
           count(DISTINCT date) AS active_days, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
    FROM ads GROUP BY ROLLUP (platform, campaign_id, ad_group_id) HAVING count(*) > 0
),
parents AS (
    SELECT depth + 1 AS child_depth, [platform, campaign_id, ad_group_id][1:depth] AS path, spend AS parent_spend
    FROM nodes
)
SELECT ['total', 'platform', 'campaign', 'ad_group'][depth + 1] AS node_level, nodes.* EXCLUDE (depth),
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr,
       spend / nullif(parent_spend, 0) AS parent_spend_share
FROM nodes LEFT JOIN parents ON child_depth = depth AND path = [platform, campaign_id, ad_group_id][1:depth - 1]
