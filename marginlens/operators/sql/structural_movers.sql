-- SKUs whose two lenses point in strictly opposite directions, one past the gate.
WITH {run_tables}
SELECT marketplace, period, sku, mom_profit_delta, yoy_profit_delta, abs(yoy_profit_delta - mom_profit_delta) AS divergence,
       CAST(row_number() OVER (PARTITION BY marketplace, period ORDER BY abs(yoy_profit_delta - mom_profit_delta) DESC, sku) AS INT) AS mover_rank
FROM deltas d JOIN gate g USING (marketplace, period)
WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL
  AND ((mom_profit_delta > 0 AND yoy_profit_delta < 0) OR (mom_profit_delta < 0 AND yoy_profit_delta > 0))
  AND (abs(mom_profit_delta) >= gate OR abs(yoy_profit_delta) >= gate)
