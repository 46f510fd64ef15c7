WITH spending AS (
    SELECT campaign_id, date, sum(cost::DECIMAL(28, 6))::DOUBLE AS x, unnest(range(8))::INT AS lag_days
    FROM tiktok_ads GROUP BY campaign_id, date
)
SELECT campaign_id, lag_days, count(*) AS pairs,
       if(min(x) < max(x) AND min(g_brand_conv) < max(g_brand_conv), corr(x, g_brand_conv), NULL) AS r
FROM spending JOIN halo_days later ON later.date = spending.date + lag_days AND later.g_brand_rows > 0
GROUP BY campaign_id, lag_days
HAVING count(*) >= 7
