-- SKU amounts a restated copy of a chosen workbook changes, per month.
WITH {run_tables}, restated AS (
  SELECT p.marketplace, p.period, p.lens, p.file_id AS original_file_id, v.file_id AS restated_file_id
  FROM pairs p JOIN valid v ON v.marketplace = p.marketplace AND v.current_period = p.period AND v.lens = p.lens
  WHERE v.file_id <> p.file_id
)
SELECT r.marketplace, r.period, r.lens, r.original_file_id, r.restated_file_id, k.month, k.sku,
       coalesce(n.gross, 0) - coalesce(o.gross, 0) AS gross_diff,
       coalesce(n.profit, 0) - coalesce(o.profit, 0) AS profit_diff,
       coalesce(n.units, 0) - coalesce(o.units, 0) AS units_diff
FROM restated r
JOIN (SELECT file_id, period AS month, sku FROM collapsed) k0 ON k0.file_id IN (r.original_file_id, r.restated_file_id)
JOIN LATERAL (SELECT k0.month AS month, k0.sku AS sku) k ON true
LEFT JOIN collapsed n ON n.file_id = r.restated_file_id AND n.period = k.month AND n.sku = k.sku
LEFT JOIN collapsed o ON o.file_id = r.original_file_id AND o.period = k.month AND o.sku = k.sku
GROUP BY ALL
HAVING gross_diff <> 0 OR profit_diff <> 0 OR units_diff <> 0
