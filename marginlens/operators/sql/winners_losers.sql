-- Per run and lens, the eight highest and lowest profit changes among material rows.
WITH {run_tables}, comps AS (
  SELECT x.marketplace, x.period, x.lens, x.sku, round(CAST(x.pd AS DECIMAL(38,10)), 2)::DOUBLE AS profit_delta,
         CASE WHEN abs(x.pd) >= g.gate THEN 'material' ELSE 'noise' END AS materiality
  FROM (
    SELECT marketplace, period, 'mom' AS lens, sku, mom_profit_delta AS pd, mom_status AS st FROM deltas
    UNION ALL SELECT marketplace, period, 'yoy', sku, yoy_profit_delta, yoy_status FROM deltas
  ) x JOIN gate g USING (marketplace, period)
  WHERE x.st IS NOT NULL
)
SELECT marketplace, period, lens, side, place, sku, profit_delta FROM (
  SELECT marketplace, period, lens, 'winner' AS side, sku, profit_delta,
         CAST(row_number() OVER (PARTITION BY marketplace, period, lens ORDER BY profit_delta DESC, sku) AS INT) AS place
  FROM comps WHERE materiality = 'material'
  UNION ALL
  SELECT marketplace, period, lens, 'loser', sku, profit_delta,
         CAST(row_number() OVER (PARTITION BY marketplace, period, lens ORDER BY profit_delta ASC, sku) AS INT)
  FROM comps WHERE materiality = 'material'
) WHERE place <= 8
