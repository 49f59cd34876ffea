-- The package's anomaly list with kinds, themes and lenses.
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
),
trail AS (
  SELECT e.marketplace, e.period, e.sku,
         avg(CAST(h.profit_margin_pct AS DOUBLE)) AS trailing_margin_pct,
         avg(CASE WHEN CAST(h.gross AS DOUBLE) <> 0 THEN -CAST(h.ad_cost AS DOUBLE) / CAST(h.gross AS DOUBLE) * 100 END) AS trailing_ad_pct
  FROM economics e JOIN sku_hist h USING (marketplace, period, sku)
  GROUP BY ALL
),
bridge_lines(line_ord, line_item) AS (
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
per_lens AS (
  SELECT marketplace, period, 'mom' AS lens, cg AS g2, mg AS g1 FROM aligned
  UNION ALL SELECT marketplace, period, 'yoy', cg, yg FROM aligned
), gross_change AS (
  SELECT p.marketplace, p.period, p.lens, coalesce(sum(coalesce(g2, 0)) - sum(coalesce(g1, 0)), 0) AS gross_change
  FROM pairs p LEFT JOIN per_lens l USING (marketplace, period, lens) GROUP BY ALL
),
ordered AS (
  SELECT marketplace, period, 'gross' AS measure, gross AS v FROM economics
  UNION ALL SELECT marketplace, period, 'margin', profit_margin_pct FROM economics WHERE profit_margin_pct IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY marketplace, period, measure ORDER BY v) - 1 AS pos,
         count(*) OVER (PARTITION BY marketplace, period, measure) AS n
  FROM ordered
), quart AS (
  SELECT marketplace, period, measure, q,
         max(v) FILTER (WHERE pos = floor((n - 1) * q)) AS lo,
         max(v) FILTER (WHERE pos = ceil((n - 1) * q)) AS hi,
         max((n - 1) * q - floor((n - 1) * q)) AS frac
  FROM numbered CROSS JOIN (VALUES (0.25), (0.5), (0.75)) qs(q)
  GROUP BY ALL
), thresholds AS (
  SELECT r.marketplace, r.period,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'gross' AND q = 0.25) AS gross_p25,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'gross' AND q = 0.5) AS gross_p50,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'gross' AND q = 0.75) AS gross_p75,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'margin' AND q = 0.25) AS margin_p25,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'margin' AND q = 0.5) AS margin_p50,
         max(lo + (hi - lo) * frac) FILTER (WHERE measure = 'margin' AND q = 0.75) AS margin_p75
  FROM (SELECT DISTINCT marketplace, period FROM economics) r LEFT JOIN quart q USING (marketplace, period)
  GROUP BY ALL
),
segments AS (
  SELECT e.marketplace, e.period, e.sku,
    CASE
      WHEN e.profit_before_ads > 0 AND e.profit <= 0 THEN 'PauseAds'
      WHEN coalesce(e.gross >= t.gross_p75 AND e.profit_margin_pct >= t.margin_p50 AND e.profit > 0, false) THEN 'Scale'
      WHEN coalesce(e.profit_margin_pct >= t.margin_p75 AND e.gross < t.gross_p50, false) THEN 'TestMore'
      WHEN coalesce(e.gross >= t.gross_p75 AND e.profit_margin_pct < t.margin_p25, false) THEN 'Fix'
      WHEN coalesce(e.gross <= t.gross_p25 AND e.profit <= 0, false) THEN 'Deprioritize'
      ELSE 'Steady'
    END AS segment
  FROM economics e JOIN thresholds t USING (marketplace, period)
),
sku_flags AS (
  SELECT marketplace, period, sku, 'A' AS rule, 'trend' AS category, 'high' AS severity, CAST(NULL AS VARCHAR) AS lens, CAST(NULL AS VARCHAR) AS component
  FROM deltas d JOIN gate g USING (marketplace, period) WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL AND mom_profit_delta <= -gate AND yoy_profit_delta <= -gate
  UNION ALL
  SELECT marketplace, period, sku, 'B', 'trend', 'medium', NULL, NULL
  FROM deltas d JOIN gate g USING (marketplace, period) WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL
    AND ((mom_profit_delta > 0 AND yoy_profit_delta < 0) OR (mom_profit_delta < 0 AND yoy_profit_delta > 0))
    AND (abs(mom_profit_delta) >= gate OR abs(yoy_profit_delta) >= gate)
  UNION ALL
  SELECT marketplace, period, sku, 'C', 'trend', 'high', NULL, NULL
  FROM deltas d JOIN gate g USING (marketplace, period) WHERE mom_profit_delta IS NOT NULL AND yoy_profit_delta IS NOT NULL AND mom_profit_delta > -gate AND yoy_profit_delta <= -gate
  UNION ALL
  SELECT marketplace, period, sku, 'D', 'margin', 'medium', lens, NULL FROM (
    SELECT marketplace, period, sku, 'mom' AS lens, mom_profit_delta AS pd, mom_gross_delta AS gd, gate FROM deltas d JOIN gate g USING (marketplace, period)
    UNION ALL SELECT marketplace, period, sku, 'yoy', yoy_profit_delta, yoy_gross_delta, gate FROM deltas d JOIN gate g USING (marketplace, period)
  ) WHERE pd IS NOT NULL AND pd <= -gate AND gd >= -gate
  UNION ALL
  SELECT marketplace, period, sku, 'E', 'ad', 'high', NULL, NULL FROM economics WHERE profit_before_ads > 0 AND profit <= 0
  UNION ALL
  SELECT e.marketplace, e.period, e.sku, 'E', 'ad', 'high', NULL, NULL
  FROM economics e
  JOIN (SELECT marketplace, period, sum(ad_spend) AS total_ad_spend FROM economics GROUP BY ALL HAVING sum(ad_spend) > 0) t USING (marketplace, period)
  JOIN deltas d USING (marketplace, period, sku) JOIN gate g USING (marketplace, period) JOIN runs r USING (marketplace, period)
  WHERE e.ad_spend / t.total_ad_spend >= 0.2
    AND (NOT r.has_mom OR coalesce(d.mom_profit_delta <= -g.gate, false)) AND (NOT r.has_yoy OR coalesce(d.yoy_profit_delta <= -g.gate, false))
  UNION ALL
  SELECT e.marketplace, e.period, e.sku, 'F', 'margin', CASE WHEN e.profit_margin_pct < 0 OR e.profit <= 0 THEN 'high' ELSE 'medium' END, NULL, NULL
  FROM economics e JOIN thresholds t USING (marketplace, period)
  WHERE e.gross >= t.gross_p75 AND e.profit_margin_pct IS NOT NULL AND e.profit_margin_pct < t.margin_p25
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'ocean_freight' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(ocean_freight) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'customs' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(customs) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'shipping' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(shipping) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'order_shipping' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(order_shipping) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'shipping_supply' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(shipping_supply) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'G', 'data_integrity', 'medium', NULL, 'return_shipping' FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(return_shipping) > gross
  UNION ALL
  SELECT e.marketplace, e.period, e.sku, 'I', 'margin', 'medium', NULL, NULL
  FROM economics e JOIN trail t USING (marketplace, period, sku) JOIN gate g USING (marketplace, period)
  WHERE e.gross >= g.gate AND e.profit_margin_pct < t.trailing_margin_pct
  UNION ALL
  SELECT e.marketplace, e.period, e.sku, 'I', 'ad', 'medium', NULL, NULL
  FROM economics e JOIN trail t USING (marketplace, period, sku) JOIN gate g USING (marketplace, period)
  WHERE e.gross >= g.gate AND CASE WHEN e.gross <> 0 THEN e.ad_spend / e.gross * 100 END > t.trailing_ad_pct
), low_volume AS (
  SELECT f.marketplace, f.period, f.sku, coalesce(e.units, 0) AS units
  FROM (SELECT DISTINCT marketplace, period, sku FROM sku_flags) f
  LEFT JOIN economics e USING (marketplace, period, sku)
  WHERE coalesce(e.units, 0) > 0 AND coalesce(e.units, 0) < 10
), channel_flags AS (
  SELECT r.marketplace, r.period, 'D' AS rule, 'margin' AS category, 'medium' AS severity, r.lens
  FROM recon r JOIN gross_change c USING (marketplace, period, lens) JOIN gate g USING (marketplace, period)
  WHERE r.profit_change <= -g.gate AND c.gross_change >= -g.gate
  UNION ALL
  SELECT b.marketplace, b.period, 'E', 'ad', 'medium', b.lens
  FROM bridge_rows b JOIN recon r USING (marketplace, period, lens) JOIN gate g USING (marketplace, period)
  WHERE b.line_item = 'Total AD Cost' AND b.current_value - b.baseline_value <= -g.gate AND r.profit_change <= -g.gate
), all_flags AS (
  SELECT marketplace, period, false AS is_channel, sku, rule, category, severity, lens, component FROM sku_flags
  UNION ALL SELECT marketplace, period, false, sku, 'H', 'caution', 'low', NULL, NULL FROM low_volume
  UNION ALL SELECT marketplace, period, true, NULL, rule, category, severity, lens, NULL FROM channel_flags
)
SELECT f.marketplace, f.period, CASE WHEN f.is_channel THEN 'channel' ELSE f.sku END AS sku, f.is_channel,
       CASE WHEN f.is_channel THEN NULL ELSE e.theme END AS theme,
       CASE f.rule WHEN 'A' THEN 'both_lenses_down' WHEN 'B' THEN 'lens_divergence' WHEN 'C' THEN 'quiet_yoy_decline'
         WHEN 'D' THEN 'profit_margin_drop' WHEN 'E' THEN 'ad_efficiency' WHEN 'F' THEN 'high_gross_low_margin'
         WHEN 'G' THEN 'cost_setup_error' WHEN 'H' THEN 'low_volume_caution' WHEN 'I' THEN 'below_historical_avg' END AS kind,
       f.rule, f.severity,
       CASE WHEN f.is_channel THEN []::VARCHAR[] WHEN f.rule IN ('A', 'B', 'C') THEN ['mom', 'yoy']
            WHEN f.rule = 'D' AND f.lens IS NOT NULL THEN [f.lens] ELSE []::VARCHAR[] END AS lenses,
       'no logged event' AS suggested_context
FROM all_flags f
LEFT JOIN economics e ON NOT f.is_channel AND e.marketplace = f.marketplace AND e.period = f.period AND e.sku = f.sku
