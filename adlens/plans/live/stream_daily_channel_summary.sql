SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr
FROM (
    SELECT date, platform, count(*) AS observations, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
    FROM ads GROUP BY ALL
)
