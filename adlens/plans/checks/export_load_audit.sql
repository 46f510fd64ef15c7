WITH headers AS (
    SELECT 'facebook' AS platform, string_agg(column_name, ',') AS expected FROM (DESCRIBE facebook_ads)
    UNION ALL SELECT 'google', string_agg(column_name, ',') FROM (DESCRIBE google_ads)
    UNION ALL SELECT 'tiktok', string_agg(column_name, ',') FROM (DESCRIBE tiktok_ads)
),
seen AS (SELECT file_id, count(*) AS total FROM judged_lines GROUP BY file_id),
loaded AS (
    SELECT file_id, count(*) AS good, min(date) AS first_date, max(date) AS last_date FROM good_lines GROUP BY file_id
)
SELECT file_id, platform,
       CASE WHEN coalesce(content, '') = '' THEN 'empty'
            WHEN regexp_split_to_array(content, '\r?\n')[1] = expected THEN 'accepted'
            ELSE 'bad_header' END AS status,
       coalesce(total, 0) AS data_lines, coalesce(good, 0) AS good_lines,
       coalesce(total, 0) - coalesce(good, 0) AS bad_lines,
       first_date, last_date,
       if(content <> '', nullif(first(file_id) OVER copies, file_id), NULL) AS repeat_of
FROM export_files LEFT JOIN headers USING (platform) LEFT JOIN seen USING (file_id) LEFT JOIN loaded USING (file_id)
WINDOW copies AS (PARTITION BY platform, content ORDER BY received_at, file_id)
