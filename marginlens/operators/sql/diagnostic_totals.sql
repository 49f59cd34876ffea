-- Amount and row count per run file, diagnostic sheet and mapped month.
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
)
SELECT file_id, sheet_name, month, amount, row_count FROM totals
