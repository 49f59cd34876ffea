-- Mean gross of each theme per calendar month against its mean over the shop's recorded months.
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
), recorded_months AS (
  SELECT DISTINCT marketplace, period_start FROM history
), theme_months AS (
  SELECT t.marketplace, t.theme, m.period_start,
         coalesce((SELECT sum(h.gross) FROM history h WHERE h.marketplace = t.marketplace AND h.period_start = m.period_start
                   AND h.theme IS NOT DISTINCT FROM t.theme), 0) AS gross
  FROM (SELECT DISTINCT marketplace, theme FROM history) t JOIN recorded_months m USING (marketplace)
), theme_means AS (
  SELECT marketplace, theme, CAST(sum(gross) AS DOUBLE) / count(*) AS mean_gross FROM theme_months GROUP BY ALL
)
SELECT g.marketplace, g.theme, CAST(month(g.period_start) AS INT) AS calendar_month, CAST(count(*) AS INT) AS years,
       CAST(sum(g.gross) AS DOUBLE) / count(*) AS avg_gross,
       CASE WHEN any_value(m.mean_gross) <> 0 THEN CAST(sum(g.gross) AS DOUBLE) / count(*) / any_value(m.mean_gross) END AS seasonal_index
FROM theme_months g JOIN theme_means m ON m.marketplace = g.marketplace AND m.theme IS NOT DISTINCT FROM g.theme
GROUP BY g.marketplace, g.theme, month(g.period_start)
