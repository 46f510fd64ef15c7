UNPIVOT (
    SELECT count(*) AS unified_total,
           count(*) FILTER (platform = 'facebook') AS facebook_source,
           count(*) FILTER (platform = 'google') AS google_source,
           count(*) FILTER (platform = 'tiktok') AS tiktok_source
    FROM ads
) ON * INTO NAME check_name VALUE row_count
