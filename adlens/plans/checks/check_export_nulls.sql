SELECT platform, count(*) AS checked_lines,
       count(*) - count(fields[1]) AS null_dates,
       count(*) - count(fields[2]) AS null_campaign_ids,
       count(*) - count(fields[3]) AS null_campaign_names,
       count(*) - count(fields[4]) AS null_ad_group_ids,
       count(*) - count(fields[5]) AS null_ad_group_names,
       count(*) - count(fields[6]) AS null_impressions,
       count(*) - count(fields[7]) AS null_clicks,
       count(*) - count(fields[8]) AS null_spend,
       count(*) - count(fields[9]) AS null_conversions
FROM judged_lines
WHERE accepted AND complete
GROUP BY platform
