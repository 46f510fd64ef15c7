SELECT platform, campaign_id, target_cpa, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions,
       sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa,
       sum(micros) / 1e6 - sum(conversions) * target_cpa AS savings
FROM ads JOIN (SELECT DISTINCT * FROM cpa_targets WHERE target_cpa IS NOT NULL) USING (platform, campaign_id)
GROUP BY platform, campaign_id, target_cpa
