SELECT platform, micros / 1e6 AS spend, conversions::BIGINT AS conversions, clicks::BIGINT AS clicks,
       micros / nullif(sum(micros) OVER (), 0) AS spend_share,
       conversions / nullif(sum(conversions) OVER (), 0) AS conv_share,
       clicks / nullif(sum(clicks) OVER (), 0) AS click_share,
       conv_share - spend_share AS conv_spend_gap_pp
FROM (SELECT platform, sum(COLUMNS(['micros', 'conversions', 'clicks'])) FROM ads GROUP BY ALL)
