SELECT quality_score, count(*) AS observations, sum(cost::DECIMAL(28, 6))::DOUBLE AS total_spend,
       sum(conversions)::BIGINT AS total_conversions, sum(clicks)::BIGINT AS total_clicks,
       total_spend / nullif(total_conversions, 0) AS cpa, total_spend / nullif(total_clicks, 0) AS avg_cpc,
       total_clicks / nullif(sum(impressions), 0) AS ctr
FROM google_ads
GROUP BY quality_score
