SELECT platform, campaign_id, campaign_name, micros / 1e6 AS spend,
       spend / if(conversions = 0, 1, conversions) AS x, conversions AS y,
       CASE WHEN spend >= 0 THEN sqrt(spend) / 5 END AS r
FROM campaign_quadrants
