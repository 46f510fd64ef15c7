WITH campaigns AS (
    SELECT platform, campaign_id, sum(micros) AS spent, sum(conversions)::BIGINT AS conversions,
           spent / nullif(sum(conversions) * 1e6, 0) AS cpa
    FROM ads GROUP BY platform, campaign_id
)
SELECT platform, campaign_id, spent / 1e6 AS spend, conversions, cpa, row_number() OVER cheapest_first AS cpa_rank,
       sum(spent) OVER cheapest_first / nullif(sum(spent) OVER (), 0) AS cum_spend_share,
       sum(conversions) OVER cheapest_first / nullif(sum(conversions) OVER (), 0) AS cum_conversion_share
FROM campaigns
WINDOW cheapest_first AS (ORDER BY cpa NULLS LAST, platform, campaign_id)
