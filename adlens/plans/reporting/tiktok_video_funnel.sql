SELECT campaign_name, sum(video_views)::BIGINT AS total_views,
       sum(COLUMNS('video_watch_(\d+)'))::BIGINT AS 'watch_\1',
       sum(COLUMNS('video_watch_(\d+)')) / nullif(total_views, 0) AS 'rate_\1',
       sum(conversions)::BIGINT AS conversions,
       sum(conversions) / nullif(total_views, 0) AS conv_per_view,
       sum(cost::DECIMAL(28, 6))::DOUBLE / nullif(sum(conversions), 0) AS cpa
FROM tiktok_ads
GROUP BY campaign_name
