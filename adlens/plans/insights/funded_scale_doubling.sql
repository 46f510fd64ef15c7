WITH sides AS (
    SELECT *, quadrant = 'Scale' AND micros > 0 AS receives, quadrant = 'Fix or Kill' AND micros > 0 AS gives,
           sum(if(receives, micros, 0)) OVER () AS wanted, sum(if(gives, micros, 0)) OVER () AS available
    FROM campaign_quadrants
),
moved AS (
    SELECT *, CASE WHEN receives THEN 1 + least(wanted, available) / wanted
                   WHEN gives THEN 1 - least(wanted, available) / available ELSE 1 END AS factor
    FROM sides
)
SELECT platform, campaign_id, campaign_name, quadrant, micros / 1e6 AS spend, conversions,
       micros * factor / 1e6 AS new_spend, conversions * factor AS new_conversions,
       sum(micros) OVER () / nullif(1e6 * sum(conversions) OVER (), 0) AS blended_cpa,
       sum(micros) OVER () / nullif(1e6 * sum(conversions * factor) OVER (), 0) AS new_blended_cpa
FROM moved
