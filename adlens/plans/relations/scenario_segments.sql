-- The present totals of each scenario's source, target and other campaigns.
WITH assigned AS (
    SELECT scenario, micros, conversions,
           MAP {'platform': platform, 'campaign_id': campaign_id, 'quadrant': quadrant} AS attribute,
           CASE WHEN attribute[target_level] = target_value THEN 'target'
                WHEN attribute[source_level] = source_value THEN 'source'
                ELSE 'others' END AS segment
    FROM (SELECT *, unnest((SELECT list(campaign) FROM campaign_quadrants campaign), recursive := true)
          FROM budget_scenarios)
)
SELECT scenario, segment, coalesce(fraction, 0) AS moved, coalesce(cpa_degradation, 0) AS degradation,
       coalesce(sum(micros), 0) / 1e6 AS spend, coalesce(sum(conversions), 0)::BIGINT AS conversions
FROM (SELECT *, unnest(['source', 'target', 'others']) AS segment FROM budget_scenarios)
LEFT JOIN assigned USING (scenario, segment)
GROUP BY ALL
