SELECT platform,
       sum(spend::DECIMAL(28, 6))::DOUBLE AS total_spend, sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions,
       total_clicks / nullif(total_impressions, 0) AS avg_ctr,
       total_spend / nullif(total_clicks, 0) AS avg_cpc,
       total_spend / nullif(total_conversions, 0) AS avg_cpa,
       total_conversions / nullif(total_clicks, 0) AS avg_cvr,
       1000 * total_spend / nullif(total_impressions, 0) AS avg_cpm,
       total_spend / nullif(sum(total_spend) OVER (), 0) AS spend_share,
       total_conversions / nullif(sum(total_conversions) OVER (), 0) AS conversion_share
FROM good_lines
GROUP BY platform
