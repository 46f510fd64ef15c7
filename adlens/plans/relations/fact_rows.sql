-- The 28 columns of the fact table, in order.
SELECT date, platform, campaign_id, campaign_name, ad_group_id, ad_group_name,
       impressions, clicks, spend, conversions, ctr, cpc, cpa, cvr,
       video_views, engagement_rate, reach, frequency, conversion_value, quality_score, search_impression_share,
       video_watch_25, video_watch_50, video_watch_75, video_watch_100, likes, shares, comments
FROM ads
