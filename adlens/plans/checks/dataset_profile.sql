SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT platform) AS platforms,
       count(DISTINCT (platform, campaign_id)) AS campaigns, count(*) AS observations
FROM ads
