WITH entries AS (
    SELECT date, platform, spend, conversions, true AS was, restatement_id IS NULL AS stays, NULL AS replaces
    FROM ads LEFT JOIN (
        SELECT date, platform, campaign_id, ad_group_id, restatement_id FROM standing_restatements
    ) USING (date, platform, campaign_id, ad_group_id)
    UNION ALL
    SELECT date, platform, spend, conversions, false, true,
           (date, platform, campaign_id, ad_group_id) IN (SELECT date, platform, campaign_id, ad_group_id FROM ads)
    FROM standing_restatements
)
SELECT date_trunc('week', date)::DATE AS week_start, platform,
       count(*) FILTER (replaces) AS replaced_keys, count(*) FILTER (NOT replaces) AS inserted_keys,
       sum(if(was, spend, 0)::DECIMAL(28, 6))::DOUBLE AS spend_before,
       sum(if(stays, spend, 0)::DECIMAL(28, 6))::DOUBLE AS spend_after,
       sum(if(was, conversions, 0))::BIGINT AS conversions_before,
       sum(if(stays, conversions, 0))::BIGINT AS conversions_after,
       spend_before / nullif(conversions_before, 0) AS cpa_before,
       spend_after / nullif(conversions_after, 0) AS cpa_after
FROM entries
GROUP BY week_start, platform
