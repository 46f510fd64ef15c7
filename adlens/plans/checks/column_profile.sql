WITH numeric_columns AS (
    SELECT platform, column_name FROM (
        SELECT 'facebook' AS platform, * FROM (DESCRIBE facebook_ads)
        UNION ALL SELECT 'google', * FROM (DESCRIBE google_ads)
        UNION ALL SELECT 'tiktok', * FROM (DESCRIBE tiktok_ads)
    )
    WHERE column_type IN ('BIGINT', 'DOUBLE')
),
figures AS (
    SELECT platform, COLUMNS(lambda c: c NOT SIMILAR TO 'platform|date|.*_id|.*_name')::DOUBLE FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads
        UNION ALL BY NAME SELECT 'google' AS platform, * FROM google_ads
        UNION ALL BY NAME SELECT 'tiktok' AS platform, * FROM tiktok_ads
    )
),
cells AS (
    SELECT *, true AS present
    FROM figures UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS(* EXCLUDE (platform))))
)
SELECT platform, column_name, count(present) AS row_count, count(present) - count(amount) AS null_count,
       count(*) FILTER (amount = 0) AS zero_count, count(DISTINCT amount) AS distinct_count,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value, stddev_samp(amount) AS std_dev
FROM numeric_columns LEFT JOIN cells USING (platform, column_name)
GROUP BY ALL
