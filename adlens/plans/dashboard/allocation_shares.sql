WITH platforms AS (
    SELECT platform, coalesce(sum(COLUMNS(['spend', 'conversions', 'clicks', 'impressions'])::DECIMAL(28, 6)), 0)
    FROM (VALUES ('facebook'), ('google'), ('tiktok')) known(platform) LEFT JOIN ads USING (platform)
    GROUP BY platform
)
SELECT metric, platform, part::DOUBLE AS amount,
       100 * part::DOUBLE / nullif(sum(part) OVER (PARTITION BY metric), 0) AS share_pct
FROM (UNPIVOT platforms ON * EXCLUDE (platform) INTO NAME metric VALUE part)
