SELECT *, sum(extra_conversions) OVER () AS total_extra_conversions
FROM (
    SELECT campaign_id, avg(search_impression_share) AS avg_share, 1 - avg_share AS lost_share,
           sum(conversions)::BIGINT AS conversions,
           sum(conversions) * lost_share / nullif(avg_share, 0) AS extra_conversions
    FROM google_ads GROUP BY campaign_id
)
