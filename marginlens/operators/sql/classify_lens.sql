-- Month gap 1 is month over month, 12 year over year; other gaps are rejected.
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
)
SELECT file_id, marketplace, path, current_period, baseline_period,
       CASE WHEN reject_reason IS NULL AND gap = 1 THEN 'mom' WHEN reject_reason IS NULL AND gap = 12 THEN 'yoy' END AS lens,
       CASE WHEN reject_reason IS NOT NULL THEN reject_reason WHEN gap NOT IN (1, 12) THEN 'bad_gap' END AS reject_reason
FROM lenses
