-- Rule B: every structural mover.
WITH {run_tables}
SELECT marketplace, period, sku, 'B' AS rule, 'trend' AS category, 'medium' AS severity, 'diverging' AS direction,
       mom_profit_delta, yoy_profit_delta, abs(yoy_profit_delta - mom_profit_delta) AS divergence
FROM deltas d JOIN gate g USING (marketplace, period)
WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL
  AND ((mom_profit_delta > 0 AND yoy_profit_delta < 0) OR (mom_profit_delta < 0 AND yoy_profit_delta > 0))
  AND (abs(mom_profit_delta) >= gate OR abs(yoy_profit_delta) >= gate)
