WITH curves AS (
    SELECT platform, campaign_id, campaign_name, count(*) AS days, regr_sxx(y, x) AS sxx, regr_slope(y, x) AS measured,
           greatest(regr_syy(y, x) - measured * measured * sxx, 0) AS unexplained
    FROM (
        SELECT platform, campaign_id, campaign_name, ln(sum(micros) / 1e6) AS x, ln(sum(conversions)) AS y
        FROM ads GROUP BY platform, campaign_id, campaign_name, date HAVING sum(micros) > 0 AND sum(conversions) > 0
    )
    GROUP BY platform, campaign_id, campaign_name HAVING min(x) < max(x)
),
pool AS (
    SELECT sum(measured * sxx) / sum(sxx) AS pooled, sum(unexplained) / nullif(sum(days - 2), 0) AS noise FROM curves
),
spread AS (
    SELECT greatest((sum(sxx * (measured - pooled) ^ 2) - (count(*) - 1) * max(noise))
                    / nullif(sum(sxx) - sum(sxx * sxx) / sum(sxx), 0), 0) AS diversity
    FROM curves, pool
),
plans AS (
    SELECT micros / 1e6 AS spent, conversions AS won, quadrant = 'Scale' AND micros > 0 AS chosen, pooled,
           coalesce(diversity * sxx / nullif(diversity * sxx + noise, 0), 0) AS trust,
           pooled + trust * coalesce(measured - pooled, 0) AS elasticity, unnest([10, 20, 30, 50, 100]) AS increase_pct
    FROM campaign_quadrants LEFT JOIN curves USING (platform, campaign_id, campaign_name), pool, spread
)
SELECT increase_pct, count(*) FILTER (chosen) AS scaled_campaigns, 0::BIGINT AS bounded_campaigns,
       max(pooled) AS pooled_elasticity, avg(trust) FILTER (chosen) AS own_curve_weight,
       sum(if(chosen, spent * increase_pct / 100, 0)) AS extra_spend,
       if(scaled_campaigns = 0, 0, sum(won * pow(1 + increase_pct / 100, elasticity) - won) FILTER (chosen))
           AS extra_conversions,
       extra_spend / nullif(extra_conversions, 0) AS marginal_cpa,
       sum(spent) / nullif(sum(won), 0) AS cpa,
       (sum(spent) + extra_spend) / nullif(sum(won) + extra_conversions, 0) AS new_cpa,
       new_cpa / nullif(cpa, 0) - 1 AS cpa_change
FROM plans
GROUP BY increase_pct
