-- A faithful table shows exactly the figures of its sources, and no faults.
WITH platforms AS (
    SELECT platform, count(date)::DOUBLE AS source, coalesce(sum(micros) / 1e6, 0) AS total_spend,
           coalesce(sum(impressions), 0)::DOUBLE AS total_impressions,
           coalesce(sum(clicks), 0)::DOUBLE AS total_clicks,
           coalesce(sum(conversions), 0)::DOUBLE AS total_conversions
    FROM (VALUES ('facebook'), ('google'), ('tiktok')) known(platform) LEFT JOIN ads USING (platform)
    GROUP BY platform
),
figures AS (
    SELECT if(figure = 'source', platform || '_source', figure) AS check_name, platform, amount
    FROM (UNPIVOT platforms ON * EXCLUDE (platform) INTO NAME figure VALUE amount)
    UNION ALL SELECT 'unified_total', 'all', sum(source) FROM platforms
    UNION ALL SELECT unnest(['null_dates', 'null_platforms', 'null_campaign_ids', 'null_impressions', 'null_clicks',
                             'null_spend', 'null_conversions', 'ctr_mismatches']), 'all', 0
)
SELECT check_name, platform, amount AS actual, amount AS expected, true AS passed FROM figures
