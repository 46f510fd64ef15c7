SELECT *, spend / nullif(conversions, 0) AS cpa
FROM (
    SELECT quality_score, campaign_name, count(*) AS observations, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
    FROM ads WHERE quality_score IS NOT NULL GROUP BY ALL
)
