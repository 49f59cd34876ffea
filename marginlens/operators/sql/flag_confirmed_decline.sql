-- Rule A: profit down by at least the gate on both lenses.
WITH {run_tables}
SELECT marketplace, period, sku, 'A' AS rule, 'trend' AS category, 'high' AS severity, 'down' AS direction,
       mom_profit_delta, yoy_profit_delta, gate
FROM deltas d JOIN gate g USING (marketplace, period)
WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL AND mom_profit_delta <= -gate AND yoy_profit_delta <= -gate
