-- Every non-empty line after a file's first, with its fields and the first thing that is wrong with it.
WITH layouts AS (
    SELECT 'facebook' AS platform, list(column_name) AS names, list(column_type) AS types FROM (DESCRIBE facebook_ads)
    UNION ALL SELECT 'google', list(column_name), list(column_type) FROM (DESCRIBE google_ads)
    UNION ALL SELECT 'tiktok', list(column_name), list(column_type) FROM (DESCRIBE tiktok_ads)
),
files AS (
    SELECT file_id, platform, names, types, regexp_split_to_array(content, '\r?\n') AS all_lines
    FROM export_files LEFT JOIN layouts USING (platform)
),
numbered AS (
    SELECT file_id, platform, names, types,
           coalesce(all_lines[1] = array_to_string(names, ','), false) AS accepted,
           generate_subscripts(all_lines, 1) AS line_no,
           unnest(all_lines) AS line
    FROM files
),
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(raw[1] = '"', replace(raw[2:-3], '""', '"'), raw[:-2]), '')
               FOR raw IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
           ] END AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
),
faults AS (
    SELECT *,
           coalesce(len(fields) = len(names), false) AS complete,
           [names[i] FOR i IN range(1, 10) IF fields[i] IS NULL][1] AS missing,
           [names[i] FOR i IN range(1, 18) IF fields[i] IS NOT NULL AND NOT CASE types[i]
               WHEN 'DATE' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d')
                                AND fields[i] >= '0001' AND try_cast(fields[i] AS DATE) IS NOT NULL
               WHEN 'BIGINT' THEN regexp_full_match(fields[i], '-?\d+') AND try_cast(fields[i] AS BIGINT) IS NOT NULL
               WHEN 'DOUBLE' THEN regexp_full_match(fields[i], '-?\d+(\.\d+)?')
               ELSE true END][1] AS misspelled
    FROM split
)
SELECT file_id, line_no, platform, accepted, line, fields, complete,
       CASE WHEN NOT complete THEN 'field_count'
            WHEN missing IS NOT NULL THEN 'missing_required'
            WHEN misspelled IS NOT NULL THEN 'bad_value' END AS reason,
       if(complete, coalesce(missing, misspelled), NULL) AS column_name
FROM faults
