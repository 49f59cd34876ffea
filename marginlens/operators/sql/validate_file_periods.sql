-- Named workbooks whose file-name months both appear as summary date ranges.
WITH {run_tables}
SELECT n.file_id, n.marketplace, n.path, n.current_period, n.baseline_period, n.lens,
       EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.current_period)
       AND EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.baseline_period) AS valid
FROM named n JOIN sheets_ok USING (file_id)
