SELECT campaign_name, sum(video_views)::BIGINT AS total_views,
       sum(COLUMNS('video_watch_(\d+)'))::BIGINT AS 'watch_\1_pct',
       sum(COLUMNS('video_watch_(\d+)')) / nullif(total_views, 0) AS 'rate_\1'
FROM tiktok_ads
GROUP BY campaign_name
