WITH regions AS (
    SELECT test_id, t.platform AS paused_platform, region, coalesce(list_contains(t.regions, region), false) AS paused,
           if(r.platform = 'google' AND campaign_name = 'Search_Brand_Terms', 'google_brand', r.platform) AS channel,
           sum(if(date < start_date, conversions, 0)) AS earlier, sum(if(date >= start_date, conversions, 0)) AS later
    FROM regional_daily r JOIN holdout_tests t ON date BETWEEN start_date - 14 AND start_date + 13
    WHERE region IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT test_id, channel, paused_platform,
           sum(earlier * paused::INT)::BIGINT AS test_before, sum(later * paused::INT)::BIGINT AS test_during,
           sum(earlier)::BIGINT - test_before AS control_before, sum(later)::BIGINT - test_during AS control_during,
           control_during / nullif(control_before, 0) AS growth
    FROM regions GROUP BY test_id, channel, paused_platform
),
spreads AS (
    SELECT test_id, channel, sum((later - growth * earlier) ^ 2 / earlier) / (count(*) - 1) AS v
    FROM regions JOIN totals USING (test_id, channel)
    WHERE NOT paused AND earlier > 0
    GROUP BY ALL HAVING count(*) > 1
)
SELECT * EXCLUDE (growth, v, squared), sqrt(if(squared >= 0, squared, NULL)) AS std_error
FROM (
    SELECT *, growth * test_before AS expected, 1 - test_during / nullif(expected, 0) AS lost_share,
           v * test_before * (1 + test_before / nullif(control_before, 0)) / nullif(expected ^ 2, 0) AS squared
    FROM totals LEFT JOIN spreads USING (test_id, channel)
)
