WITH ranked AS (
    SELECT week_start, platform, campaign_id,
           row_number() OVER (board ORDER BY conversions DESC, spend, campaign_id) AS week_rank,
           spend, conversions, spend / nullif(conversions, 0) AS cpa,
           conversions / nullif(sum(conversions) OVER board, 0) AS conversion_share
    FROM (
        SELECT week_start, platform, campaign_id, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions
        FROM ads GROUP BY ALL
    )
    WINDOW board AS (PARTITION BY week_start, platform)
)
SELECT * FROM ranked
LEFT JOIN (SELECT week_start + 7 AS week_start, platform, campaign_id, week_rank AS previous_rank FROM ranked)
    USING (week_start, platform, campaign_id)
WHERE week_rank <= 5
