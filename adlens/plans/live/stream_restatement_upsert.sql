SELECT date, platform, campaign_id, ad_group_id, restatement_id, campaign_name, ad_group_name,
       impressions, clicks, spend, conversions, spend / nullif(conversions, 0) AS cpa
FROM standing_restatements
