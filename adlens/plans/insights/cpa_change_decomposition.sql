WITH campaigns AS (
    SELECT platform, campaign_id, week_start, sum(micros) / 1e6 AS spent, sum(conversions) AS won,
           won / nullif(sum(won) OVER (PARTITION BY platform, week_start), 0) AS weight
    FROM ads GROUP BY platform, campaign_id, week_start
),
paired AS (
    SELECT *, coalesce(won > 0 AND won_before > 0, false) AS continuing,
           spent / nullif(won, 0) AS price, spent_before / nullif(won_before, 0) AS price_before
    FROM campaigns FULL JOIN (
        SELECT platform, campaign_id, week_start + 7 AS week_start,
               spent AS spent_before, won AS won_before, weight AS weight_before
        FROM campaigns
    ) USING (platform, campaign_id, week_start)
)
SELECT week_start, platform, sum(spent) / sum(won) AS cpa, sum(spent_before) / sum(won_before) AS previous_cpa,
       coalesce(sum(weight_before * (price - price_before)) FILTER (continuing), 0) AS rate_effect,
       coalesce(sum((weight - weight_before) * price) FILTER (continuing), 0) AS mix_effect,
       coalesce(sum(spent) FILTER (NOT continuing), 0) / sum(won)
           - coalesce(sum(spent_before) FILTER (NOT continuing), 0) / sum(won_before) AS turnover_effect
FROM paired
GROUP BY week_start, platform
HAVING sum(won) > 0 AND sum(won_before) > 0
