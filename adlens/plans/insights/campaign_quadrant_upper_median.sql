WITH rated AS (
    SELECT *, -quantile_disc(-cpa, 0.5) OVER () AS upper_cpa, -quantile_disc(-cvr, 0.5) OVER () AS upper_cvr
    FROM campaign_quadrants
)
SELECT platform, campaign_id, campaign_name, micros / 1e6 AS spend, conversions, clicks, impressions,
       cpa, cvr, clicks / nullif(impressions, 0) AS ctr, active_days,
       coalesce(['Fix or Kill', 'Reduce Cost', 'Optimize Funnel', 'Scale']
                [1 + (cvr >= upper_cvr)::INT + 2 * (cpa <= upper_cpa)::INT], 'Fix or Kill') AS quadrant,
       upper_cpa AS median_cpa, upper_cvr AS median_cvr
FROM rated
