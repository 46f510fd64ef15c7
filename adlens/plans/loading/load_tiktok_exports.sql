SELECT date, campaign_id, campaign_name, ad_group_id AS adgroup_id, ad_group_name AS adgroup_name,
       impressions, clicks, spend AS cost, conversions,
       fields[10]::BIGINT AS video_views, fields[11]::BIGINT AS video_watch_25, fields[12]::BIGINT AS video_watch_50,
       fields[13]::BIGINT AS video_watch_75, fields[14]::BIGINT AS video_watch_100,
       fields[15]::BIGINT AS likes, fields[16]::BIGINT AS shares, fields[17]::BIGINT AS comments
FROM good_lines
WHERE platform = 'tiktok'
