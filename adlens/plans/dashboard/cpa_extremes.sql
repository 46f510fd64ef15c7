WITH members AS (
    SELECT dimension, label, sum(micros) / (sum(conversions) * 1e6) AS price
    FROM (
        SELECT 'campaign' AS dimension, concat_ws('/', platform, campaign_id, campaign_name) AS label,
               campaign_id AS id, micros, conversions FROM ads
        UNION ALL
        SELECT 'weekday', dayname(date), '', micros, conversions FROM ads
    )
    GROUP BY dimension, label, id
    HAVING sum(micros) > 0 AND sum(conversions) > 0
)
SELECT dimension, first(label ORDER BY price, label) AS best_label, min(price) AS best_cpa,
       first(label ORDER BY price DESC, label) AS worst_label, max(price) AS worst_cpa,
       max(price) / min(price) - 1 AS spread
FROM members
GROUP BY dimension
