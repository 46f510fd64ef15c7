WITH stocks AS (
    SELECT decay_pct, today.g_brand_conv AS y, sum(past.tt_spend * pow(decay_pct / 100, today.date - past.date)) AS x
    FROM (SELECT *, unnest(range(0, 100, 10)) AS decay_pct FROM halo_days WHERE g_brand_rows > 0) today
    JOIN halo_days past ON past.date <= today.date AND past.tt_rows > 0
    WHERE today.date <= (SELECT max(date) FROM tiktok_ads)
    GROUP BY decay_pct, today.date, today.g_brand_conv
)
SELECT decay_pct::INT AS decay_pct, count(x) AS pairs,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
       r IS NOT NULL AND row_number() OVER (ORDER BY round(r, 12) DESC NULLS LAST, decay_pct) = 1 AS is_best
FROM range(0, 100, 10) decays(decay_pct) LEFT JOIN stocks USING (decay_pct)
GROUP BY decays.decay_pct
