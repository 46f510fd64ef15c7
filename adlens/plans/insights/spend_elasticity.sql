WITH days AS (
    SELECT platform, campaign_id, sum(micros) AS spent, sum(conversions) AS won,
           2 * row_number() OVER (campaign ORDER BY spent, date) <= count(*) OVER campaign + 1 AS low
    FROM ads GROUP BY platform, campaign_id, date
    WINDOW campaign AS (PARTITION BY platform, campaign_id)
)
SELECT platform, campaign_id, count(*) AS active_days,
       sum(spent) FILTER (low) / nullif(sum(won) FILTER (low) * 1e6, 0) AS low_cpa,
       sum(spent) FILTER (NOT low) / nullif(sum(won) FILTER (NOT low) * 1e6, 0) AS high_cpa,
       high_cpa / nullif(low_cpa, 0) - 1 AS cpa_change,
       (avg(won) FILTER (NOT low) / nullif(avg(won) FILTER (low), 0) - 1)
           / nullif(avg(spent) FILTER (NOT low) / nullif(avg(spent) FILTER (low), 0) - 1, 0) AS elasticity,
       round(elasticity, 11) < 0.95 AS diminishing
FROM days
GROUP BY platform, campaign_id
