SELECT *, spend / nullif(conversions, 0) AS cpa, clicks / nullif(impressions, 0) AS ctr,
       spend / nullif(clicks, 0) AS cpc
FROM (
    SELECT week_start, platform, sum(micros) / 1e6 AS spend,
           sum(COLUMNS(['impressions', 'clicks', 'conversions']))::BIGINT
    FROM ads GROUP BY ALL
)
