SELECT * EXCLUDE (fields), clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr
FROM good_lines
