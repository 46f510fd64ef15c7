SELECT date, campaign_id, campaign_name, ad_group_id AS ad_set_id, ad_group_name AS ad_set_name,
       impressions, clicks, spend, conversions,
       fields[10]::BIGINT AS video_views, fields[11]::DOUBLE AS engagement_rate,
       fields[12]::BIGINT AS reach, fields[13]::DOUBLE AS frequency
FROM good_lines
WHERE platform = 'facebook'
