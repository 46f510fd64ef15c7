SELECT platform, sum(micros) / 1e6 AS total_spend,
       sum(COLUMNS('^(impressions|clicks|conversions)$'))::BIGINT AS 'total_\1'
FROM ads
GROUP BY platform
