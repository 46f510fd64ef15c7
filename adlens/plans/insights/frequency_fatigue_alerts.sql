WITH weeks AS (
    SELECT campaign_id, ad_group_id AS ad_set_id, week_start, avg(frequency) AS avg_frequency,
           sum(frequency::DECIMAL(28, 9)) AS exposures, count(frequency) AS readings,
           sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa
    FROM ads WHERE platform = 'facebook' GROUP BY ALL
)
SELECT campaign_id, ad_set_id, week_start, avg_frequency, cpa, previous_cpa,
       coalesce(exposures > 3 * readings, false) AS over_cap,
       coalesce(exposures > 2.5 * readings AND cpa > previous_cpa, false) AS fatigued
FROM weeks
LEFT JOIN (SELECT campaign_id, ad_set_id, week_start + 7 AS week_start, cpa AS previous_cpa FROM weeks)
    USING (campaign_id, ad_set_id, week_start)
WHERE over_cap OR fatigued
