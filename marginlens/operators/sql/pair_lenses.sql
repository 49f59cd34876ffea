-- For every shop, month and lens: the valid workbook with the smallest path.
WITH catalog AS (
SELECT file_id, marketplace, folder || '/' || file_name AS path, file_name
FROM pl_files
WHERE lower(file_name) LIKE '%.xlsm' AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
), parts AS (
  SELECT file_id, marketplace, path, regexp_matches(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})') AS hit,
         TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 1) AS INT) AS y1, TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 2) AS INT) AS m1,
         TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 3) AS INT) AS y2, TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 4) AS INT) AS m2
  FROM catalog
), periods AS (
  SELECT file_id, marketplace, path,
         CASE WHEN NOT hit THEN 'no_pattern' WHEN NOT (m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12) THEN 'bad_month' END AS reject_reason,
         CASE WHEN hit AND m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12 THEN greatest(make_date(y1, m1, 1), make_date(y2, m2, 1)) END AS current_period,
         CASE WHEN hit AND m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12 THEN least(make_date(y1, m1, 1), make_date(y2, m2, 1)) END AS baseline_period
  FROM parts
), lenses AS (
  SELECT *, date_diff('month', baseline_period, current_period) AS gap FROM periods
), named AS (
  SELECT file_id, marketplace, path, current_period, baseline_period,
         CASE WHEN gap = 1 THEN 'mom' ELSE 'yoy' END AS lens
  FROM lenses WHERE reject_reason IS NULL AND gap IN (1, 12)
), sheets_ok AS (
  SELECT file_id FROM (SELECT DISTINCT file_id, sheet_name FROM sheet_list)
  WHERE sheet_name IN ('Profit Margin', 'Summary')
  GROUP BY file_id HAVING count(*) = 2
), starts AS (
  SELECT DISTINCT file_id, unnest(regexp_extract_all(cell, '(\d{2}/\d{2}/\d{4})\s*-\s*\d{2}/\d{2}/\d{4}', 1)) AS s
  FROM (SELECT file_id, unnest(cells) AS cell FROM (SELECT DISTINCT * FROM summary_cells))
), months AS (
  SELECT DISTINCT file_id, make_date(CAST(substr(s, 7, 4) AS INT), CAST(substr(s, 1, 2) AS INT), 1) AS month
  FROM starts WHERE CAST(substr(s, 1, 2) AS INT) BETWEEN 1 AND 12
), valid AS (
  SELECT n.* FROM named n JOIN sheets_ok USING (file_id)
  WHERE EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.current_period)
    AND EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.baseline_period)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY marketplace, current_period, lens ORDER BY path, file_id) AS rn FROM valid
)
SELECT marketplace, current_period AS period, lens, file_id, path, baseline_period FROM ranked WHERE rn = 1
