SELECT week_start, platform, campaign_id, target_cpa, sum(micros) / 1e6 AS spend,
       sum(conversions)::BIGINT AS conversions,
       (sum(micros) - sum(conversions) * (target_cpa::DECIMAL(28, 6) * 1000000)::HUGEINT) / 1e6 AS overspend
FROM ads
JOIN (SELECT platform, campaign_id, min(target_cpa) AS target_cpa FROM cpa_targets GROUP BY ALL)
    USING (platform, campaign_id)
GROUP BY week_start, platform, campaign_id, target_cpa
HAVING overspend > 0
