WITH days AS (
    SELECT platform, campaign_id, date, sum(micros)::DOUBLE AS spent,
           median(spent) OVER (PARTITION BY platform, campaign_id) AS usual
    FROM ads GROUP BY platform, campaign_id, date
),
judged AS (
    SELECT platform, campaign_id, median(abs(spent - usual)) AS spread
    FROM days GROUP BY ALL HAVING count(*) >= 7 AND spread > 0
)
SELECT platform, campaign_id, date, spent / 1e6 AS spend, usual / 1e6 AS median_spend, spread / 1e6 AS mad,
       0.6745 * (spent - usual) / spread AS score
FROM days JOIN judged USING (platform, campaign_id)
WHERE 6745 * abs(spent - usual) > 35000 * spread
