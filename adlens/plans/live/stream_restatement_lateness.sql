SELECT received_date, platform, count(*) AS restatements, avg(lag_days) AS avg_lag_days,
       max(lag_days)::INT AS max_lag_days, count(*) FILTER (lag_days > 7) AS over_week
FROM (
    SELECT DISTINCT restatement_id, platform, received_at::DATE AS received_date, received_date - date AS lag_days
    FROM ad_restatements
)
GROUP BY ALL
