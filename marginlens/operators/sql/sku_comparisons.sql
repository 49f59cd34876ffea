-- Per present lens: current, baseline and change of profit per SKU, with materiality.
WITH {run_tables}
SELECT x.marketplace, x.period, x.lens, x.sku, e.theme,
       round(CAST(coalesce(x.cp, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS profit_current,
       round(CAST(coalesce(x.cp, 0) - x.pd AS DECIMAL(38,10)), 2)::DOUBLE AS profit_baseline,
       round(CAST(x.pd AS DECIMAL(38,10)), 2)::DOUBLE AS profit_delta,
       round(CAST(CASE WHEN coalesce(x.cp, 0) - x.pd <> 0 THEN x.pd / (coalesce(x.cp, 0) - x.pd) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS profit_delta_pct,
       CAST(round(CAST(x.ud AS DECIMAL(38,10)), 0) AS BIGINT) AS units_delta,
       CASE WHEN abs(x.pd) >= g.gate THEN 'material' ELSE 'noise' END AS materiality
FROM (
  SELECT marketplace, period, 'mom' AS lens, sku, current_profit AS cp, mom_profit_delta AS pd, mom_units_delta AS ud, mom_status AS st FROM deltas
  UNION ALL SELECT marketplace, period, 'yoy', sku, current_profit, yoy_profit_delta, yoy_units_delta, yoy_status FROM deltas
) x
JOIN gate g USING (marketplace, period)
LEFT JOIN economics e ON e.marketplace = x.marketplace AND e.period = x.period AND e.sku = x.sku
WHERE x.st IS NOT NULL
