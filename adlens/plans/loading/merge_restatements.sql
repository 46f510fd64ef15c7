SELECT date, platform, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions, clicks, spend, conversions,
       clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(conversions, 0) AS cpa, conversions / nullif(clicks, 0) AS cvr,
       restatement_id
FROM (
    FROM ads ANTI JOIN ad_restatements USING (date, platform, campaign_id, ad_group_id)
    UNION ALL BY NAME
    FROM standing_restatements
)
