-- One metadata row per run: month labels and bounds, run type, version, currency, sources.
WITH {run_tables}
SELECT r.marketplace, r.period, strftime(r.period, '%B %Y') AS current_label,
       r.period AS current_start, last_day(r.period) AS current_end,
       CASE WHEN r.has_mom THEN CAST(r.period - INTERVAL 1 MONTH AS DATE) END AS mom_start,
       CASE WHEN r.has_mom THEN last_day(CAST(r.period - INTERVAL 1 MONTH AS DATE)) END AS mom_end,
       CASE WHEN r.has_yoy THEN CAST(r.period - INTERVAL 12 MONTH AS DATE) END AS yoy_start,
       CASE WHEN r.has_yoy THEN last_day(CAST(r.period - INTERVAL 12 MONTH AS DATE)) END AS yoy_end,
       CASE WHEN r.has_yoy THEN 'MoM+YoY' ELSE 'MoM' END AS run_type, r.has_mom, r.has_yoy,
       '1.0.0' AS schema_version, s.currency,
       concat_ws(' + ', pm.path, py.path) AS source_file
FROM runs r
LEFT JOIN (SELECT DISTINCT marketplace, currency FROM shops) s USING (marketplace)
LEFT JOIN pairs pm ON pm.marketplace = r.marketplace AND pm.period = r.period AND pm.lens = 'mom'
LEFT JOIN pairs py ON py.marketplace = r.marketplace AND py.period = r.period AND py.lens = 'yoy'
