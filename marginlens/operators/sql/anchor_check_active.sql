-- For runs with both files: do the current month's active sums agree, per measure?
WITH {run_tables}, file_totals AS (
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
)
SELECT marketplace, period, measure, canonical, other, abs(canonical - other) AS gap, abs(canonical - other) <= 0.01 AS ok
FROM (
  SELECT marketplace, period, 'gross' AS measure, mom_a_gross AS canonical, yoy_a_gross AS other FROM both_files
  UNION ALL SELECT marketplace, period, 'profit', mom_a_profit, yoy_a_profit FROM both_files
  UNION ALL SELECT marketplace, period, 'units', mom_a_units, yoy_a_units FROM both_files
)
