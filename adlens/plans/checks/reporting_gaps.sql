WITH gaps AS (
    SELECT platform, campaign_id, ad_group_id, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY platform, campaign_id, ad_group_id ORDER BY date) - 1 AS gap_end
    FROM ads
    QUALIFY gap_end >= gap_start
),
missing AS (SELECT *, gap_start + unnest(range(gap_end - gap_start + 1))::INT AS date FROM gaps)
SELECT platform, campaign_id, ad_group_id, gap_start, gap_end,
       count(*) AS missing_days, count(*) - count(reported) AS outage_days
FROM missing LEFT JOIN (SELECT DISTINCT platform, date, true AS reported FROM ads) USING (platform, date)
GROUP BY ALL
