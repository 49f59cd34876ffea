-- One warning per run and month from the Canceled Shipping sheet, month-over-month file first.
WITH {run_tables}, diag_sheets AS (
  SELECT DISTINCT file_id, sheet_name FROM sheet_list
  WHERE sheet_name IN ('Unmapped Ads', 'Canceled Shipping', 'Orders Without Payout', 'Unmapped Payout')
    AND list_contains(coalesce(columns, []::VARCHAR[]), 'Period')
), usable AS (
  SELECT file_id, sheet_name, row_idx, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(period_code, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(period_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END) AS BIGINT) AS code,
         CASE WHEN sheet_name = 'Unmapped Payout' THEN 0 ELSE CAST(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS DOUBLE) END AS amount
  FROM (SELECT DISTINCT * FROM diagnostic_rows)
  WHERE sheet_name IN ('Unmapped Ads', 'Canceled Shipping', 'Orders Without Payout', 'Unmapped Payout')
    AND CASE WHEN regexp_matches(regexp_replace(period_code, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(period_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END IS NOT NULL
), totals AS (
  SELECT u.file_id, u.sheet_name, CASE u.code WHEN 1 THEN f.baseline_period WHEN 2 THEN f.period END AS month,
         sum(u.amount) AS amount, count(*) AS row_count
  FROM usable u JOIN diag_sheets ds USING (file_id, sheet_name)
  JOIN (SELECT DISTINCT file_id, period, baseline_period FROM pairs) f USING (file_id)
  WHERE u.code IN (1, 2)
  GROUP BY ALL
),
canceled_shipping_files AS (
  SELECT p.marketplace, p.period, p.file_id, CASE WHEN p.lens = 'mom' THEN 0 ELSE 1 END AS prio
  FROM pairs p JOIN diag_sheets ds ON ds.file_id = p.file_id AND ds.sheet_name = 'Canceled Shipping'
), canceled_shipping_usable AS (
  SELECT file_id, count(*) AS n FROM usable WHERE sheet_name = 'Canceled Shipping' GROUP BY file_id
), canceled_shipping_rows AS (
  SELECT f.marketplace, f.period, f.prio, f.period AS subject_period, 0.0 AS amount, 0 AS row_count
  FROM canceled_shipping_files f LEFT JOIN canceled_shipping_usable u USING (file_id) WHERE u.n IS NULL
  UNION ALL
  SELECT f.marketplace, f.period, f.prio, t.month, t.amount, t.row_count
  FROM canceled_shipping_files f JOIN canceled_shipping_usable u USING (file_id)
  JOIN totals t ON t.file_id = f.file_id AND t.sheet_name = 'Canceled Shipping'
), canceled_shipping AS (
  SELECT marketplace, period, 'canceled_shipping' AS code, subject_period, 'info' AS severity,
         arg_min(amount, prio) AS amount, CAST(arg_min(row_count, prio) AS BIGINT) AS row_count
  FROM canceled_shipping_rows GROUP BY marketplace, period, subject_period
)
SELECT * FROM canceled_shipping
