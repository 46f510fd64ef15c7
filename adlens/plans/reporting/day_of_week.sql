SELECT dayname(date) AS day_name, (dayofweek(date) + 1)::INT AS day_num, sum(micros) / 1e6 AS total_spend,
       sum(conversions)::BIGINT AS total_conversions, sum(clicks)::BIGINT AS total_clicks,
       sum(impressions)::BIGINT AS total_impressions,
       total_spend / nullif(total_conversions, 0) AS cpa, total_conversions / nullif(total_clicks, 0) AS cvr,
       total_clicks / nullif(total_impressions, 0) AS ctr, count(DISTINCT date) AS num_days
FROM ads
GROUP BY 1, 2
