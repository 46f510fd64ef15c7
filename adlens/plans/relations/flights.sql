-- Each campaign's runs of spending dates that are at most three days apart.
WITH days AS (
    SELECT platform, campaign_id, date, count(*) AS reports, sum(micros) AS spent, sum(conversions) AS won,
           date - lag(date) OVER (PARTITION BY platform, campaign_id ORDER BY date) AS step
    FROM ads WHERE spend > 0 GROUP BY platform, campaign_id, date
),
numbered AS (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY platform, campaign_id ORDER BY date) AS flight FROM days
)
SELECT platform, campaign_id, min(date) AS flight_start, max(date) AS flight_end, sum(reports)::BIGINT AS observations,
       sum(spent) / 1e6 AS spend, sum(won)::BIGINT AS conversions, spend / nullif(conversions, 0) AS cpa
FROM numbered
GROUP BY platform, campaign_id, flight
