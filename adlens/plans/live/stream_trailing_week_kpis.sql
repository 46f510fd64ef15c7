SELECT *, spend / nullif(conversions, 0) AS cpa, clicks / nullif(impressions, 0) AS ctr
FROM (
    SELECT window_start, window_start + 6 AS window_end, platform, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
    FROM (SELECT *, date - unnest(range(7))::INT AS window_start FROM ads)
    GROUP BY window_start, platform
)
