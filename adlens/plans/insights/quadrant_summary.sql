SELECT quadrant, count(*) AS campaigns, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions,
       count(*) / sum(count(*)) OVER () AS campaign_share,
       sum(micros) / nullif(sum(sum(micros)) OVER (), 0) AS spend_share,
       sum(conversions) / nullif(sum(sum(conversions)) OVER (), 0) AS conversion_share
FROM campaign_quadrants
GROUP BY quadrant
