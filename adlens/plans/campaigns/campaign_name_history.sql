WITH days AS (SELECT platform, campaign_id, date, max(campaign_name) AS campaign_name FROM ads GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY platform, campaign_id ORDER BY date)
              - row_number() OVER (PARTITION BY platform, campaign_id, campaign_name ORDER BY date) AS run
    FROM days
)
SELECT platform, campaign_id, (row_number() OVER history)::INT AS version, campaign_name,
       min(date) AS valid_from, lead(min(date)) OVER history AS valid_to, count(*) AS active_days
FROM runs
GROUP BY platform, campaign_id, campaign_name, run
WINDOW history AS (PARTITION BY platform, campaign_id ORDER BY min(date))
