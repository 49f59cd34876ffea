-- Per present lens: percent changes over the signed baseline, margin points, baseline figures.
WITH {run_tables}
SELECT marketplace, period, lens,
       round(CAST(CASE WHEN (b_gross) <> 0 AND (c_gross - b_gross) IS NOT NULL THEN (c_gross - b_gross) / (b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS gross_pct,
       round(CAST(CASE WHEN (b_profit) <> 0 AND (c_profit - b_profit) IS NOT NULL THEN (c_profit - b_profit) / (b_profit) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS profit_pct,
       round(CAST(CASE WHEN (b_units) <> 0 AND (c_units - b_units) IS NOT NULL THEN (c_units - b_units) / (b_units) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS units_pct,
       round(CAST(round(CAST(CASE WHEN (c_gross) <> 0 AND (c_profit) IS NOT NULL THEN (c_profit) / (c_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE - round(CAST(CASE WHEN (b_gross) <> 0 AND (b_profit) IS NOT NULL THEN (b_profit) / (b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS DECIMAL(38,10)), 2)::DOUBLE AS margin_pts,
       round(CAST(b_gross AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_gross, round(CAST(b_profit AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_profit,
       CAST(round(CAST(b_units AS DECIMAL(38,10)), 0) AS BIGINT) AS baseline_units,
       round(CAST(CASE WHEN (b_gross) <> 0 AND (b_profit) IS NOT NULL THEN (b_profit) / (b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_margin_pct
FROM (
  SELECT p.marketplace, p.period, p.lens,
    max(b.cur) FILTER (WHERE b.line_item = 'Total Gross Sale') AS c_gross,
    max(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END) FILTER (WHERE b.line_item = 'Total Gross Sale') AS b_gross,
    max(b.cur) FILTER (WHERE b.line_item = 'Total Profit') AS c_profit,
    max(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END) FILTER (WHERE b.line_item = 'Total Profit') AS b_profit,
    max(b.cur) FILTER (WHERE b.line_item = 'Total Sold Units') AS c_units,
    max(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END) FILTER (WHERE b.line_item = 'Total Sold Units') AS b_units
  FROM pairs p LEFT JOIN by_role b USING (marketplace, period)
  GROUP BY p.marketplace, p.period, p.lens
) WHERE b_gross IS NOT NULL AND b_profit IS NOT NULL
