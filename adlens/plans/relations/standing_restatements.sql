-- The newest correction of each ad group and date.
SELECT * FROM ad_restatements
QUALIFY row_number() OVER (
    PARTITION BY date, platform, campaign_id, ad_group_id ORDER BY received_at DESC, restatement_id DESC
) = 1
