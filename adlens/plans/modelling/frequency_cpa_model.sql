WITH observed AS (
    SELECT campaign_id, ad_set_id, frequency AS x, ln(spend / conversions) AS y
    FROM facebook_ads WHERE frequency IS NOT NULL AND spend > 0 AND conversions > 0
),
centred AS (
    SELECT 'pooled' AS model, x - avg(x) OVER () AS dx, y - avg(y) OVER () AS dy FROM observed
    UNION ALL
    SELECT 'within_ad_set', x - avg(x) OVER own, y - avg(y) OVER own FROM observed
    WINDOW own AS (PARTITION BY campaign_id, ad_set_id)
)
SELECT model, count(dx) AS observations, if(max(dx) > 1e-12, sum(dx * dy) / sum(dx * dx), NULL) AS slope,
       exp(slope) - 1 AS cpa_change_per_exposure
FROM (VALUES ('pooled'), ('within_ad_set')) models(model) LEFT JOIN centred USING (model)
GROUP BY model
