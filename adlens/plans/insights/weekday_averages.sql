SELECT *, (row_number() OVER (ORDER BY cpa NULLS LAST, day_name))::INT AS cpa_rank
FROM (
    SELECT dayname(date) AS day_name, count(DISTINCT date) AS num_days, sum(micros) / 1e6 / num_days AS avg_spend,
           sum(conversions) / num_days AS avg_conversions, sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa,
           sum(conversions) / nullif(sum(clicks), 0) AS cvr
    FROM ads GROUP BY day_name
)
