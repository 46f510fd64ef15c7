SELECT scenario, giver.spend * moved AS moved_spend, giver.conversions * moved AS lost_conversions,
       (taker.spend + moved_spend) * taker.conversions / nullif(taker.spend, 0)
           - taker.conversions - lost_conversions AS best_case_gain,
       (taker.spend + moved_spend) * taker.conversions / nullif(taker.spend, 0)
           / nullif(taker.conversions + lost_conversions, 0) - 1 AS break_even_degradation,
       degradation AS assumed_degradation,
       break_even_degradation > degradation + 1e-12 AS pays
FROM scenario_segments giver JOIN scenario_segments taker USING (scenario, moved, degradation)
WHERE giver.segment = 'source' AND taker.segment = 'target'
