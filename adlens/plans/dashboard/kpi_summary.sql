SELECT *, spend / nullif(conversions, 0) AS cpa, 100 * clicks / nullif(impressions, 0) AS ctr_pct,
       100 * conversions / nullif(clicks, 0) AS cvr_pct, 1000 * spend / nullif(impressions, 0) AS cpm
FROM (
    SELECT coalesce(platform, 'all') AS platform_filter, coalesce(sum(micros), 0) / 1e6 AS spend,
           coalesce(sum(COLUMNS(['impressions', 'clicks', 'conversions'])), 0)::BIGINT
    FROM (VALUES ('facebook'), ('google'), ('tiktok')) known(platform) LEFT JOIN ads USING (platform)
    GROUP BY ROLLUP (platform)
)
