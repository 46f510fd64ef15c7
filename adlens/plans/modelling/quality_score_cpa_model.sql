WITH observed AS (
    SELECT campaign_id, quality_score AS x, ln(cost / conversions) AS y
    FROM google_ads WHERE quality_score IS NOT NULL AND cost > 0 AND conversions > 0
),
centred AS (
    SELECT 'pooled' AS model, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy FROM observed
    UNION ALL
    SELECT 'within_campaign', x - avg(x) OVER own, y - avg(y) OVER own FROM observed
    WINDOW own AS (PARTITION BY campaign_id)
)
SELECT model, count(dx) AS observations, sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope,
       exp(slope) - 1 AS cpa_change_per_point
FROM (VALUES ('pooled'), ('within_campaign')) models(model) LEFT JOIN centred USING (model)
GROUP BY model
