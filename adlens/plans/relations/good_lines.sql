-- The export lines that load, with their nine required fields typed.
SELECT file_id, line_no,
       try_cast(fields[1] AS DATE) AS date,
       platform,
       fields[2] AS campaign_id, fields[3] AS campaign_name, fields[4] AS ad_group_id, fields[5] AS ad_group_name,
       try_cast(fields[6] AS BIGINT) AS impressions,
       try_cast(fields[7] AS BIGINT) AS clicks,
       try_cast(fields[8] AS DOUBLE) AS spend,
       try_cast(fields[9] AS BIGINT) AS conversions,
       fields
FROM judged_lines
WHERE accepted AND reason IS NULL
