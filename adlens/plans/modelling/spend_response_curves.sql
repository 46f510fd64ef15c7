SELECT platform, campaign_id, count(*) AS fitted_days, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS elasticity, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT platform, campaign_id, ln(sum(micros) / 1e6) AS x, ln(sum(conversions)) AS y
    FROM ads GROUP BY platform, campaign_id, date HAVING sum(micros) > 0 AND sum(conversions) > 0
)
GROUP BY platform, campaign_id
HAVING count(*) >= 7 AND min(x) < max(x)
