WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, platform, campaign_id,
           sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa, sum(conversions) / nullif(sum(clicks), 0) AS cvr
    FROM ads GROUP BY ALL
),
placed AS (
    SELECT *, coalesce(['Fix or Kill', 'Reduce Cost', 'Optimize Funnel', 'Scale']
                       [1 + (cvr >= median(cvr) OVER peers)::INT + 2 * (cpa <= median(cpa) OVER peers)::INT],
                       'Fix or Kill') AS quadrant
    FROM months
    WINDOW peers AS (PARTITION BY month_start)
)
SELECT * FROM placed LEFT JOIN (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, platform, campaign_id, quadrant AS previous_quadrant
    FROM placed
) USING (month_start, platform, campaign_id)
