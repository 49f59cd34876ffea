-- Final outcome of every run that ever had a usable file, files taken in upload order.
WITH {run_tables}, summary_lines_any AS (
  SELECT DISTINCT file_id FROM (SELECT file_id, unnest(cells) AS cell FROM (SELECT DISTINCT * FROM summary_cells) WHERE row_idx = 0)
  WHERE CASE WHEN regexp_matches(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END IS NOT NULL
),
file_totals AS (
  SELECT file_id, period, sum(gross) AS gross, sum(profit) AS profit,
         sum(gross) FILTER (WHERE units > 0) AS a_gross, sum(profit) FILTER (WHERE units > 0) AS a_profit,
         sum(units) FILTER (WHERE units > 0) AS a_units
  FROM collapsed GROUP BY ALL
), both_files AS (
  SELECT r.marketplace, r.period,
         coalesce(m.gross, 0) AS mom_gross, coalesce(y.gross, 0) AS yoy_gross,
         coalesce(m.profit, 0) AS mom_profit, coalesce(y.profit, 0) AS yoy_profit,
         coalesce(m.a_gross, 0) AS mom_a_gross, coalesce(y.a_gross, 0) AS yoy_a_gross,
         coalesce(m.a_profit, 0) AS mom_a_profit, coalesce(y.a_profit, 0) AS yoy_a_profit,
         coalesce(m.a_units, 0) AS mom_a_units, coalesce(y.a_units, 0) AS yoy_a_units
  FROM runs r
  LEFT JOIN file_totals m ON m.file_id = r.mom_file AND m.period = r.period
  LEFT JOIN file_totals y ON y.file_id = r.yoy_file AND y.period = r.period
  WHERE r.has_mom AND r.has_yoy
), failed AS (
  SELECT marketplace, period FROM both_files
  WHERE abs(mom_gross - yoy_gross) > 0.01 OR abs(mom_profit - yoy_profit) > 0.01
     OR abs(mom_a_gross - yoy_a_gross) > 0.01 OR abs(mom_a_profit - yoy_a_profit) > 0.01 OR abs(mom_a_units - yoy_a_units) > 0.01
), history AS (
  SELECT e.marketplace, e.period AS period_start, last_day(e.period) AS period_end, e.sku, e.theme,
         CAST(round_even(CAST(e.units AS DECIMAL(38,10)), 0) AS BIGINT) AS units,
         CAST(round_even(CAST(e.gross AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS gross,
         CAST(round_even(CAST(e.profit AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS profit,
         CAST(round_even(CAST(e.profit_margin_pct AS DECIMAL(38,10)), 4) AS DECIMAL(18,4)) AS profit_margin_pct,
         CAST(round_even(CAST(-e.ad_spend AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS ad_cost
  FROM economics e
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.marketplace = e.marketplace AND f.period = e.period)
), sku_hist AS (
  SELECT * FROM (
    SELECT e.marketplace, e.period, e.sku, h.period_start, h.units, h.gross, h.profit, h.profit_margin_pct, h.ad_cost,
           CAST(row_number() OVER (PARTITION BY e.marketplace, e.period, e.sku ORDER BY h.period_start DESC) AS INT) AS lag
    FROM economics e JOIN history h ON h.marketplace = e.marketplace AND h.sku = e.sku AND h.period_start < e.period
  ) WHERE lag <= 3
),
facts AS (
  SELECT v.file_id, v.marketplace, v.path, v.lens, v.current_period AS period, f.modified_at,
         v.file_id IN (SELECT file_id FROM collapsed) AS sku_ok,
         v.file_id IN (SELECT file_id FROM summary_lines_any) AS summary_ok,
         coalesce(t.gross, 0) AS gross, coalesce(t.profit, 0) AS profit, coalesce(t.a_gross, 0) AS a_gross,
         coalesce(t.a_profit, 0) AS a_profit, coalesce(t.a_units, 0) AS a_units,
         (SELECT count(DISTINCT line_item) FROM summary_lines s WHERE s.file_id = v.file_id AND s.period = v.current_period
            AND s.line_item IN ('Total Gross Sale', 'Total Profit') AND s.value IS NOT NULL) = 2 AS kpi_ok
  FROM valid v JOIN (SELECT DISTINCT file_id, modified_at FROM pl_files) f USING (file_id)
  LEFT JOIN file_totals t ON t.file_id = v.file_id AND t.period = v.current_period
), steps AS (
  SELECT marketplace, period,
         row_number() OVER w AS step,
         min({'path': path, 'file_id': file_id}) FILTER (WHERE lens = 'mom') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mom,
         min({'path': path, 'file_id': file_id}) FILTER (WHERE lens = 'yoy') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yoy
  FROM facts WINDOW w AS (PARTITION BY marketplace, period ORDER BY modified_at, file_id)
), evals AS (
  SELECT s.marketplace, s.period, s.step,
    CASE
      WHEN EXISTS (SELECT 1 FROM run_ledger l WHERE l.marketplace = s.marketplace AND l.period = s.period AND l.status = 'complete') THEN 'skipped'
      WHEN NOT ((m.file_id IS NULL OR m.sku_ok) AND (y.file_id IS NULL OR y.sku_ok)) THEN 'bad_sku_sheet'
      WHEN NOT ((m.file_id IS NULL OR m.summary_ok) AND (y.file_id IS NULL OR y.summary_ok)) THEN 'bad_summary'
      WHEN m.file_id IS NOT NULL AND y.file_id IS NOT NULL AND (abs(m.gross - y.gross) > 0.01 OR abs(m.profit - y.profit) > 0.01
           OR abs(m.a_gross - y.a_gross) > 0.01 OR abs(m.a_profit - y.a_profit) > 0.01 OR abs(m.a_units - y.a_units) > 0.01) THEN 'anchor_mismatch'
      WHEN NOT coalesce(m.kpi_ok, y.kpi_ok) THEN 'no_channel_metrics'
      ELSE 'complete'
    END AS outcome,
    s.mom.path AS mom_source, s.yoy.path AS yoy_source
  FROM steps s
  LEFT JOIN facts m ON m.file_id = s.mom.file_id
  LEFT JOIN facts y ON y.file_id = s.yoy.file_id
)
SELECT marketplace, period, outcome, mom_source, yoy_source FROM (
  SELECT *, coalesce(min(step) FILTER (WHERE outcome = 'complete') OVER w, max(step) OVER w) AS pick
  FROM evals WINDOW w AS (PARTITION BY marketplace, period)
) WHERE step = pick
