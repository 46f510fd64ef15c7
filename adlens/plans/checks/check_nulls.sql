SELECT count(*) - count(date) AS null_dates, count(*) - count(platform) AS null_platforms,
       count(*) - count(campaign_id) AS null_campaign_ids,
       count(*) - count(COLUMNS('^(impressions|clicks|spend|conversions)$')) AS 'null_\1'
FROM ads
