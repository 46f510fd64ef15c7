WITH weeks AS (
    SELECT week_start, sum(micros) / 1e6 AS spent, spent / nullif(sum(conversions), 0) AS price
    FROM ads
    WHERE week_start BETWEEN (SELECT min(date) FROM ads) AND (SELECT max(date) - 6 FROM ads)
    GROUP BY week_start
)
SELECT min(week_start) AS first_week, max(week_start) AS last_week,
       first(spent ORDER BY week_start) AS first_spend, last(spent ORDER BY week_start) AS last_spend,
       first(price ORDER BY week_start) AS first_cpa, last(price ORDER BY week_start) AS last_cpa,
       last_spend / nullif(first_spend, 0) - 1 AS spend_growth, last_cpa / nullif(first_cpa, 0) - 1 AS cpa_growth
FROM weeks
HAVING count(*) > 0
