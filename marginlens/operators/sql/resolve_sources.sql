-- Which workbook supplies each role's month of every run.
WITH {run_tables}
SELECT marketplace, period, role, month, file_id FROM sources
