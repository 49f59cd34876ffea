-- Credit not allocated to SKUs in the year-back baseline month.
WITH {run_tables}
SELECT b.marketplace, b.period, 'yoy_unallocated_credit' AS code, CAST(b.period - INTERVAL 12 MONTH AS DATE) AS subject_period,
       'info' AS severity, b.yoy AS amount
FROM by_role b JOIN runs r USING (marketplace, period)
WHERE r.has_yoy AND b.line_item = 'Unallocated Credit' AND b.yoy IS NOT NULL
