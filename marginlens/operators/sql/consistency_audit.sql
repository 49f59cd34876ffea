-- Percent changes and margin points rechecked from the package's rounded figures.
WITH {run_tables}, kpi AS (
  SELECT marketplace, period,
         max(cur) FILTER (WHERE line_item = 'Total Gross Sale') AS gross,
         max(cur) FILTER (WHERE line_item = 'Total Profit') AS profit
  FROM by_role GROUP BY ALL
), lens_changes AS (
  SELECT p.marketplace, p.period, p.lens,
         max(b.cur) FILTER (WHERE b.line_item = 'Total Gross Sale') AS c_gross,
         max(b.cur) FILTER (WHERE b.line_item = 'Total Profit') AS c_profit,
         max(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END) FILTER (WHERE b.line_item = 'Total Gross Sale') AS b_gross,
         max(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END) FILTER (WHERE b.line_item = 'Total Profit') AS b_profit
  FROM pairs p LEFT JOIN by_role b USING (marketplace, period)
  GROUP BY p.marketplace, p.period, p.lens
), rounded AS (
  SELECT l.marketplace, l.period, l.lens,
         round(CAST(k.gross AS DECIMAL(38,10)), 2)::DOUBLE AS gross, round(CAST(k.profit AS DECIMAL(38,10)), 2)::DOUBLE AS profit, round(CAST(CASE WHEN (k.gross) <> 0 AND (k.profit) IS NOT NULL THEN (k.profit) / (k.gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS cur_margin,
         round(CAST(CASE WHEN (l.b_gross) <> 0 AND (l.c_gross - l.b_gross) IS NOT NULL THEN (l.c_gross - l.b_gross) / (l.b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS gross_pct, round(CAST(CASE WHEN (l.b_profit) <> 0 AND (l.c_profit - l.b_profit) IS NOT NULL THEN (l.c_profit - l.b_profit) / (l.b_profit) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS profit_pct,
         round(CAST(round(CAST(CASE WHEN (l.c_gross) <> 0 AND (l.c_profit) IS NOT NULL THEN (l.c_profit) / (l.c_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE - round(CAST(CASE WHEN (l.b_gross) <> 0 AND (l.b_profit) IS NOT NULL THEN (l.b_profit) / (l.b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS DECIMAL(38,10)), 2)::DOUBLE AS margin_pts, round(CAST(l.b_gross AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_gross, round(CAST(l.b_profit AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_profit, round(CAST(CASE WHEN (l.b_gross) <> 0 AND (l.b_profit) IS NOT NULL THEN (l.b_profit) / (l.b_gross) * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS baseline_margin_pct
  FROM lens_changes l JOIN kpi k USING (marketplace, period)
  WHERE l.b_gross IS NOT NULL AND l.b_profit IS NOT NULL AND k.gross IS NOT NULL AND k.profit IS NOT NULL
)
SELECT marketplace, period, lens, "check", stored, implied, 'internal_inconsistency' AS code, 'warn' AS severity FROM (
  SELECT marketplace, period, lens, 'gross' AS "check", gross_pct AS stored, (gross - baseline_gross) / abs(baseline_gross) * 100 AS implied
  FROM rounded WHERE baseline_gross IS NOT NULL AND baseline_gross <> 0 AND gross_pct IS NOT NULL
  UNION ALL
  SELECT marketplace, period, lens, 'profit', profit_pct, (profit - baseline_profit) / abs(baseline_profit) * 100
  FROM rounded WHERE baseline_profit IS NOT NULL AND baseline_profit <> 0 AND profit_pct IS NOT NULL
  UNION ALL
  SELECT marketplace, period, lens, 'margin', margin_pts, cur_margin - baseline_margin_pct
  FROM rounded WHERE cur_margin IS NOT NULL AND baseline_margin_pct IS NOT NULL AND margin_pts IS NOT NULL
) WHERE abs(implied - stored) > 0.1
