WITH weeks AS (
    SELECT week_start, sum(micros) / 1e6 AS spend, sum(COLUMNS(['impressions', 'clicks', 'conversions']))::BIGINT
    FROM ads GROUP BY ALL
)
SELECT this.week_start, weekofyear(this.week_start)::INT AS week_num,
       this.spend, this.conversions, this.clicks, this.impressions,
       this.spend / nullif(this.conversions, 0) AS cpa, this.clicks / nullif(this.impressions, 0) AS ctr,
       earlier.conversions AS prev_week_conv,
       this.conversions / nullif(earlier.conversions, 0) - 1 AS wow_conv_change,
       this.spend / nullif(earlier.spend, 0) - 1 AS wow_spend_change
FROM weeks this ASOF LEFT JOIN weeks earlier ON this.week_start > earlier.week_start
