-- SKU counts and profit change per run, present lens and status.
WITH {run_tables}
SELECT p.marketplace, p.period, p.lens, s.status,
       count(d.sku) AS sku_count, coalesce(sum(d.profit_delta), 0) AS profit_delta
FROM pairs p
CROSS JOIN (VALUES ('continuing'), ('new'), ('lapsed'), ('absent')) s(status)
LEFT JOIN (
  SELECT marketplace, period, sku, 'mom' AS lens, mom_status AS status, mom_profit_delta AS profit_delta FROM deltas
  UNION ALL SELECT marketplace, period, sku, 'yoy', yoy_status, yoy_profit_delta FROM deltas
) d ON d.marketplace = p.marketplace AND d.period = p.period AND d.lens = p.lens AND d.status = s.status
GROUP BY ALL
