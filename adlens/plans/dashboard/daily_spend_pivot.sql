SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0) / 1e6
FROM (SELECT date, platform, micros FROM ads) PIVOT (sum(micros) FOR platform IN ('facebook', 'google', 'tiktok'))
