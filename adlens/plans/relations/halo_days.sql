-- TikTok's spend and Google's brand conversions per date, each null on a date without such rows.
SELECT * FROM (
    SELECT date, count(*) AS tt_rows, sum(cost::DECIMAL(28, 6))::DOUBLE AS tt_spend FROM tiktok_ads GROUP BY date
) FULL JOIN (
    SELECT date, count(*) AS g_brand_rows, sum(conversions)::BIGINT AS g_brand_conv
    FROM google_ads WHERE campaign_name = 'Search_Brand_Terms' GROUP BY date
) USING (date)
