WITH days AS (
    SELECT date, platform,
           CASE WHEN sum(conversions) > 0 THEN
               sign(sum(micros)) * ((abs(sum(micros)) + 5000 * sum(conversions)) // (10000 * sum(conversions))) / 100
           END AS cpa
    FROM ads GROUP BY ALL
)
SELECT * FROM days PIVOT (max(cpa) FOR platform IN ('facebook', 'google', 'tiktok'))
