-- Rule D per SKU: profit fell by the gate on a lens while gross fell by less.
WITH {run_tables}
SELECT * FROM (
  SELECT marketplace, period, sku, 'mom' AS lens, 'D' AS rule, 'margin' AS category, 'medium' AS severity, 'down' AS direction,
         mom_profit_delta AS profit_delta, mom_gross_delta AS gross_delta, gate FROM deltas d JOIN gate g USING (marketplace, period)
  UNION ALL
  SELECT marketplace, period, sku, 'yoy', 'D', 'margin', 'medium', 'down', yoy_profit_delta, yoy_gross_delta, gate FROM deltas d JOIN gate g USING (marketplace, period)
) WHERE profit_delta IS NOT NULL AND profit_delta <= -gate AND gross_delta >= -gate
