WITH projected AS (
    SELECT scenario, segment, spend, conversions,
           spend + CASE segment WHEN 'source' THEN -moved WHEN 'target' THEN moved ELSE 0 END
                   * sum(spend) FILTER (segment = 'source') OVER (PARTITION BY scenario) AS new_spend,
           CASE segment WHEN 'source' THEN conversions * (1 - moved)
                        WHEN 'target' THEN new_spend / nullif(spend / nullif(conversions, 0) * (1 + degradation), 0)
                        ELSE conversions END AS new_conversions
    FROM scenario_segments
)
SELECT *, new_conversions - conversions AS conversion_change, new_spend / nullif(new_conversions, 0) AS new_cpa
FROM (
    FROM projected
    UNION ALL
    SELECT scenario, 'total', sum(spend), sum(conversions)::BIGINT, sum(new_spend),
           if(count(new_conversions) = 3, sum(new_conversions), NULL)
    FROM projected GROUP BY scenario
)
