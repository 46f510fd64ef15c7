WITH campaigns AS (
    SELECT platform, campaign_id, last(campaign_name ORDER BY date, campaign_name) AS campaign_name,
           sum(micros) AS spent, sum(conversions)::BIGINT AS conversions,
           avg(frequency) AS avg_frequency, avg(quality_score) AS avg_quality_score,
           avg(search_impression_share) AS avg_impression_share,
           sum(conversion_value) / nullif(spent / 1e6, 0) AS return_on_spend,
           sum(video_watch_100) / nullif(sum(video_views), 0) AS completion_rate
    FROM ads GROUP BY platform, campaign_id
)
SELECT platform, campaign_id, campaign_name, spent / 1e6 AS spend, conversions, spend / nullif(conversions, 0) AS cpa,
       cpa / nullif(sum(spent) OVER peers / nullif(sum(conversions) OVER peers * 1e6, 0), 0) AS cpa_index,
       target_cpa, spend - conversions * target_cpa AS savings,
       avg_frequency, avg_quality_score, avg_impression_share, return_on_spend, completion_rate
FROM campaigns
LEFT JOIN (SELECT platform, campaign_id, min(target_cpa) AS target_cpa FROM cpa_targets GROUP BY ALL)
    USING (platform, campaign_id)
WINDOW peers AS (PARTITION BY platform)
