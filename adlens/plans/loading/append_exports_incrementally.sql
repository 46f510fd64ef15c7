SELECT *, spend / nullif(conversions, 0) AS cpa
FROM (
    SELECT date, platform, count(*) - count(file_id) AS old_rows, count(file_id) AS new_rows,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend::DECIMAL(28, 6))::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions
    FROM (FROM ads UNION ALL BY NAME FROM good_lines)
    GROUP BY ALL
)
