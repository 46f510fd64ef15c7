WITH campaigns AS (
    SELECT campaign_name, sum(video_views) AS seen, sum(video_watch_100) AS finished,
           finished / nullif(seen, 0) AS completion_rate,
           finished / nullif(sum(video_watch_50), 0) AS retention_50_to_100,
           sum(conversions) / nullif(seen, 0) AS conv_per_view
    FROM tiktok_ads GROUP BY campaign_name
)
SELECT * EXCLUDE (seen, finished), first(campaign_name) OVER by_views AS baseline_name,
       completion_rate / nullif(first(completion_rate) OVER by_views, 0) - 1 AS completion_lift,
       conv_per_view / nullif(first(conv_per_view) OVER by_views, 0) AS conv_per_view_ratio,
       sum(finished) OVER () / nullif(sum(seen) OVER (), 0) AS overall_completion_rate
FROM campaigns
WINDOW by_views AS (ORDER BY seen DESC NULLS LAST, campaign_name)
