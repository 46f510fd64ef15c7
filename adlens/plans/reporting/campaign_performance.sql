SELECT platform, campaign_id, campaign_name, active_days, impressions, clicks, micros / 1e6 AS spend, conversions,
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc, cpa, cvr,
       1000 * spend / nullif(impressions, 0) AS cpm
FROM campaign_quadrants
