SELECT platform, campaign_id, today AS date,
       count(DISTINCT ads.date) FILTER (today - ads.date < 7) AS active_days_7d,
       sum(micros) FILTER (today - ads.date < 7) / 1e6 AS spend_7d,
       (sum(conversions) FILTER (today - ads.date < 7))::BIGINT AS conversions_7d,
       spend_7d / nullif(conversions_7d, 0) AS cpa_7d,
       sum(micros) FILTER (today - ads.date >= 7) / 1e6
           / nullif(sum(conversions) FILTER (today - ads.date >= 7), 0) AS prior_cpa_7d,
       cpa_7d / nullif(prior_cpa_7d, 0) - 1 AS cpa_change
FROM (SELECT DISTINCT platform, campaign_id, date AS today FROM ads) JOIN ads USING (platform, campaign_id)
WHERE today - ads.date BETWEEN 0 AND 13
GROUP BY platform, campaign_id, today
