SELECT if(grouping(date) = 0, 'daily', 'campaign') AS extract_name,
       CASE platform WHEN 'facebook' THEN 'Facebook' WHEN 'google' THEN 'Google' ELSE 'TikTok' END AS platform,
       date, campaign_id, campaign_name, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
FROM ads
GROUP BY GROUPING SETS ((ads.platform, date), (ads.platform, campaign_id, campaign_name))
