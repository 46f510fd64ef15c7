WITH contenders AS (
    SELECT platform, campaign_id, sum(micros) / 1e6 AS spend, sum(conversions)::BIGINT AS conversions,
           sum(micros) / (sum(conversions) * 1e6) AS cpa, sum(conversions) / sum(clicks) AS cvr
    FROM ads GROUP BY platform, campaign_id
    HAVING sum(micros) > 0 AND sum(clicks) > 0 AND sum(ads.conversions) > 0
)
SELECT * FROM contenders own
WHERE NOT EXISTS (
    FROM contenders rival
    WHERE rival.cpa <= own.cpa AND rival.cvr >= own.cvr AND rival.conversions >= own.conversions
      AND (rival.cpa < own.cpa OR rival.cvr > own.cvr OR rival.conversions > own.conversions)
)
