-- Summary grids as long (file, month, line item, value) rows; the last row of a label wins.
WITH cells AS (
  SELECT DISTINCT * FROM summary_cells
), header AS (
  SELECT file_id, CASE WHEN regexp_matches(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END AS period, max(pos) AS pos
  FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos FROM cells WHERE row_idx = 0)
  WHERE CASE WHEN regexp_matches(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END IS NOT NULL
  GROUP BY ALL
), lines AS (
  SELECT file_id, regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS line_item, arg_max(cells, row_idx) AS cells
  FROM cells WHERE row_idx > 0 AND cells[1] IS NOT NULL AND regexp_replace(cells[1], '^\s+|\s+$', '', 'g') <> ''
  GROUP BY ALL
)
SELECT l.file_id, h.period, l.line_item,
       CASE WHEN regexp_matches(regexp_replace(l.cells[h.pos], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(l.cells[h.pos], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM lines l JOIN header h USING (file_id)
