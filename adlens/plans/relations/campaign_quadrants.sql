-- Each named campaign's totals and its action quadrant.
WITH campaigns AS (
    SELECT platform, campaign_id, campaign_name, sum(micros) AS micros, sum(conversions)::BIGINT AS conversions,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions, count(DISTINCT date) AS active_days
    FROM ads GROUP BY ALL
),
rated AS (
    SELECT *, micros / nullif(conversions * 1e6, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr,
           median(cpa) OVER () AS median_cpa, median(cvr) OVER () AS median_cvr
    FROM campaigns
)
SELECT *, coalesce(['Fix or Kill', 'Reduce Cost', 'Optimize Funnel', 'Scale']
                   [1 + (cvr >= median_cvr)::INT + 2 * (cpa <= median_cpa)::INT], 'Fix or Kill') AS quadrant
FROM rated
