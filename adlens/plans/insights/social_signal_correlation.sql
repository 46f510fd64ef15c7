WITH observations AS (
    SELECT unnest(['completion_rate', 'shares', 'comments', 'likes']) AS signal_name,
           unnest([video_watch_100 / nullif(video_views, 0), shares, comments, likes]) AS x, conversions AS y
    FROM tiktok_ads
)
SELECT signal_name, count(x) AS pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
       (row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, signal_name))::INT AS strength_rank
FROM (VALUES ('completion_rate'), ('shares'), ('comments'), ('likes')) signals(signal_name)
LEFT JOIN (FROM observations WHERE x IS NOT NULL) USING (signal_name)
GROUP BY signal_name
