WITH scores AS (
    SELECT quality_score, count(*) AS observations, count(DISTINCT campaign_name) AS campaigns,
           sum(micros) / nullif(sum(conversions) * 1e6, 0) AS cpa, sum(micros) / nullif(sum(clicks) * 1e6, 0) AS avg_cpc
    FROM ads WHERE quality_score IS NOT NULL GROUP BY quality_score
),
steps AS (
    SELECT this.*, lower_one.quality_score AS previous_score, this.cpa / nullif(lower_one.cpa, 0) - 1 AS cpa_change
    FROM scores this ASOF LEFT JOIN scores lower_one ON this.quality_score > lower_one.quality_score
)
SELECT *, avg(cpa_change) OVER () AS mean_cpa_change FROM steps
