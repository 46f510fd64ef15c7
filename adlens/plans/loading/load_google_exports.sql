SELECT date, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions, clicks, spend AS cost, conversions,
       fields[10]::DOUBLE AS conversion_value, fields[11]::DOUBLE AS ctr, fields[12]::DOUBLE AS avg_cpc,
       fields[13]::BIGINT AS quality_score, fields[14]::DOUBLE AS search_impression_share
FROM good_lines
WHERE platform = 'google'
