-- SKUs whose mom and yoy changes disagree in sign, zero as up, largest yoy first.
WITH {run_tables}, comps AS (
  SELECT x.marketplace, x.period, x.lens, x.sku, round(CAST(x.pd AS DECIMAL(38,10)), 2)::DOUBLE AS profit_delta,
         CASE WHEN abs(x.pd) >= g.gate THEN 'material' ELSE 'noise' END AS materiality
  FROM (
    SELECT marketplace, period, 'mom' AS lens, sku, mom_profit_delta AS pd, mom_status AS st FROM deltas
    UNION ALL SELECT marketplace, period, 'yoy', sku, yoy_profit_delta, yoy_status FROM deltas
  ) x JOIN gate g USING (marketplace, period)
  WHERE x.st IS NOT NULL
)
SELECT marketplace, period, place, sku, mom_profit_delta, yoy_profit_delta FROM (
  SELECT m.marketplace, m.period, m.sku, m.profit_delta AS mom_profit_delta, y.profit_delta AS yoy_profit_delta,
         CAST(row_number() OVER (PARTITION BY m.marketplace, m.period ORDER BY abs(y.profit_delta) DESC, m.sku) AS INT) AS place
  FROM comps m JOIN comps y ON y.marketplace = m.marketplace AND y.period = m.period AND y.sku = m.sku AND y.lens = 'yoy'
  WHERE m.lens = 'mom' AND (m.profit_delta < 0) <> (y.profit_delta < 0)
) WHERE place <= 8
