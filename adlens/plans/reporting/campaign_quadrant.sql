SELECT platform, campaign_id, campaign_name, micros / 1e6 AS spend, conversions, clicks, impressions,
       cpa, cvr, clicks / nullif(impressions, 0) AS ctr, active_days, quadrant, median_cpa, median_cvr
FROM campaign_quadrants
