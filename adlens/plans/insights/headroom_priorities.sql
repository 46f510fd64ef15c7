SELECT *, row_number() OVER cheapest_first AS priority,
       sum(extra_conversions) OVER cheapest_first AS cum_extra_conversions,
       sum(extra_spend) OVER cheapest_first AS cum_extra_spend
FROM (
    SELECT campaign_id, avg(search_impression_share) AS avg_share,
           sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa,
           sum(conversions) * (1 / nullif(avg_share, 0) - 1) AS extra_conversions,
           sum(micros) / 1e6 * (1 / nullif(avg_share, 0) - 1) AS extra_spend
    FROM ads WHERE platform = 'google' GROUP BY campaign_id
)
WHERE extra_conversions > 0 AND cpa > 0
WINDOW cheapest_first AS (ORDER BY cpa, campaign_id)
