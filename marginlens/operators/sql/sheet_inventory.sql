-- State of each expected sheet of every named workbook.
WITH {run_tables}
SELECT n.file_id, e.sheet_name,
       CASE WHEN l.file_id IS NULL THEN 'absent'
            WHEN (e.sheet_name = 'Profit Margin' AND NOT EXISTS (SELECT 1 FROM sku_sheet k WHERE k.file_id = n.file_id))
              OR (e.sheet_name = 'Summary' AND NOT EXISTS (SELECT 1 FROM summary_cells c WHERE c.file_id = n.file_id AND c.row_idx > 0))
              OR (e.sheet_name NOT IN ('Profit Margin', 'Summary') AND NOT EXISTS (
                    SELECT 1 FROM diagnostic_rows d WHERE d.file_id = n.file_id AND d.sheet_name = e.sheet_name)) THEN 'empty'
            ELSE 'filled' END AS state,
       e.sheet_name IN ('Profit Margin', 'Summary') AS required,
       n.file_id IN (SELECT file_id FROM sheets_ok) AS file_ok
FROM named n
CROSS JOIN (VALUES ('Profit Margin'), ('Summary'), ('Unmapped Ads'), ('Canceled Shipping'), ('Orders Without Payout'), ('Unmapped Payout')) e(sheet_name)
LEFT JOIN (SELECT DISTINCT file_id, sheet_name FROM sheet_list) l ON l.file_id = n.file_id AND l.sheet_name = e.sheet_name
