-- Bars of the profit bridge chart per run and lens, with running totals, peak and trough.
WITH {run_tables}, bridge_lines(line_ord, line_item) AS (
  VALUES (1, 'Total Gross Sale'), (2, 'Total Refund'), (3, 'Total Marketplace Shipping Cost'), (4, 'Total Referral Fee'), (5, 'Total Affiliate Commission'), (6, 'Refund Administration Fee'), (7, 'Affiliate Ads Commission'), (8, 'Co-funded Promotion Fee'), (9, 'Campaign Service Fee'), (10, 'Total AD Cost'), (11, 'Total Order Shipping Cost'), (12, 'Total Shipping Supply Cost'), (13, 'Total Returned Shipping Cost'), (14, 'Total Other Expense'), (15, 'Total Cost of Goods Sold'), (16, 'Total Ocean Freight Cost'), (17, 'Total Customs')
), bridge_rows AS (
  SELECT p.marketplace, p.period, p.lens, CAST(bl.line_ord AS INT) AS line_ord, bl.line_item,
         coalesce(b.cur, 0) AS current_value,
         coalesce(CASE WHEN p.lens = 'mom' THEN b.mom ELSE b.yoy END, 0) AS baseline_value
  FROM pairs p CROSS JOIN bridge_lines bl
  LEFT JOIN by_role b ON b.marketplace = p.marketplace AND b.period = p.period AND b.line_item = bl.line_item
),
recon AS (
  SELECT p.marketplace, p.period, p.lens, p.baseline_period,
         coalesce(tp.cur, 0) - coalesce(CASE WHEN p.lens = 'mom' THEN tp.mom ELSE tp.yoy END, 0) AS profit_change,
         ls.line_sum
  FROM pairs p
  JOIN (SELECT marketplace, period, lens, sum(current_value - baseline_value) AS line_sum FROM bridge_rows GROUP BY ALL) ls USING (marketplace, period, lens)
  LEFT JOIN (SELECT * FROM by_role WHERE line_item = 'Total Profit') tp USING (marketplace, period)
),
kpi AS (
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
),
shares AS (
  SELECT b.marketplace, b.period, b.lens, b.line_ord, b.line_item,
         round(CAST(b.current_value - b.baseline_value AS DECIMAL(38,10)), 2)::DOUBLE AS delta
  FROM bridge_rows b JOIN recon r USING (marketplace, period, lens)
), steps AS (
  SELECT s.marketplace, s.period, s.lens, s.line_item, s.delta, r.baseline_profit,
         CAST(row_number() OVER (PARTITION BY s.marketplace, s.period, s.lens
              ORDER BY CASE WHEN s.line_item LIKE '%Gross%' THEN 0 ELSE s.line_ord END, s.line_ord) AS INT) AS step
  FROM shares s JOIN rounded r USING (marketplace, period, lens)
  WHERE s.line_item LIKE '%Gross%' OR s.line_item NOT LIKE '%Profit%'
), running AS (
  SELECT *, baseline_profit + sum(delta) OVER (PARTITION BY marketplace, period, lens ORDER BY step
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM steps
), bars AS (
  SELECT marketplace, period, lens, 0 AS step,
         strftime(CAST(period - CASE WHEN lens = 'mom' THEN INTERVAL 1 MONTH ELSE INTERVAL 12 MONTH END AS DATE), '%B %Y') AS label,
         CAST(NULL AS DOUBLE) AS delta, baseline_profit AS running_total, 0.0 AS bottom, baseline_profit AS height
  FROM rounded
  UNION ALL
  SELECT marketplace, period, lens, step,
         CASE WHEN line_item LIKE '%Gross%' THEN 'Gross'
              ELSE substr(replace(replace(replace(replace(line_item, 'Cost of Goods Sold', 'COGS'), 'Total ', ''), ' Cost', ''), ' Sale', ''), 1, 18) END,
         delta, after, least(after - delta, after), abs(delta)
  FROM running
), ends AS (
  SELECT r.marketplace, r.period, r.lens, coalesce(max(s.step), 0) + 1 AS step, strftime(r.period, '%B %Y') AS label,
         CAST(NULL AS DOUBLE) AS delta, r.profit AS running_total, 0.0 AS bottom, r.profit AS height
  FROM rounded r LEFT JOIN steps s USING (marketplace, period, lens)
  GROUP BY r.marketplace, r.period, r.lens, r.profit
)
SELECT b.marketplace, b.period, b.lens, CAST(b.step AS INT) AS step, b.label, b.delta, b.running_total, b.bottom, b.height, x.peak, x.trough
FROM (SELECT * FROM bars UNION ALL SELECT * FROM ends) b
JOIN (SELECT marketplace, period, lens, max(running_total) AS peak, min(running_total) AS trough FROM bars GROUP BY ALL) x
  USING (marketplace, period, lens)
