SELECT date, platform, impressions, clicks, spend, conversions,
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr,
       video_views, conversion_value, likes, shares, comments
FROM (
    SELECT date, platform, sum(micros) / 1e6 AS spend, sum(conversion_value) AS conversion_value,
           sum(COLUMNS(['impressions', 'clicks', 'conversions', 'video_views', 'likes', 'shares', 'comments']))::BIGINT
    FROM ads GROUP BY ALL
)
