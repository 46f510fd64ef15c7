SELECT floor((frequency::DECIMAL(28, 9) - 1.15) * 20)::BIGINT AS bin_index,
       (115 + 5 * bin_index) / 100 AS bin_low, (120 + 5 * bin_index) / 100 AS bin_high, count(*) AS observations,
       avg(spend / nullif(conversions, 0)) AS avg_cpa, avg(clicks / nullif(impressions, 0)) AS avg_ctr,
       avg_cpa / nullif(lag(avg_cpa) OVER (ORDER BY bin_index), 0) - 1 AS cpa_change,
       avg_ctr / nullif(lag(avg_ctr) OVER (ORDER BY bin_index), 0) - 1 AS ctr_change
FROM facebook_ads
WHERE frequency IS NOT NULL
GROUP BY bin_index
