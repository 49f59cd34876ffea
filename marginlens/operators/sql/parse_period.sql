-- Month of every SKU-sheet row: start month of the first date range in its text.
SELECT DISTINCT file_id, row_idx, CASE WHEN regexp_matches(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END AS period
FROM sku_sheet
