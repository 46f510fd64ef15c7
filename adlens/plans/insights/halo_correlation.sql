WITH spending AS (SELECT date, tt_spend, unnest([0, 1]) AS lag_days FROM halo_days WHERE tt_rows > 0),
pairs AS (
    SELECT lag_days, spending.tt_spend AS x, later.g_brand_conv AS y
    FROM spending JOIN halo_days later ON later.date = spending.date + lag_days AND later.g_brand_rows > 0
)
SELECT lag_days, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (VALUES (0), (1)) lags(lag_days) LEFT JOIN pairs USING (lag_days)
GROUP BY lag_days
