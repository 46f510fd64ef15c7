SELECT 'google' AS platform, date, campaign_id, ctr AS computed_ctr, clicks / nullif(impressions, 0) AS verified_ctr,
       abs(computed_ctr - verified_ctr) AS diff
FROM google_ads
WHERE diff > 0.0001
ORDER BY diff DESC, date, campaign_id, computed_ctr, verified_ctr
LIMIT 10
