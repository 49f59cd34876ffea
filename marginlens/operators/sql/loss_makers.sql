-- Every active SKU with a negative rounded current profit.
WITH {run_tables}, ordered AS (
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
export AS (
  SELECT e.marketplace, e.period, e.sku, n.product_name, e.theme,
         CAST(round(CAST(e.units AS DECIMAL(38,10)), 0) AS BIGINT) AS units,
         round(CAST(e.gross AS DECIMAL(38,10)), 2)::DOUBLE AS gross, round(CAST(e.profit AS DECIMAL(38,10)), 2)::DOUBLE AS profit, round(CAST(e.profit_margin_pct AS DECIMAL(38,10)), 2)::DOUBLE AS profit_margin_pct,
         round(CAST(e.ad_spend AS DECIMAL(38,10)), 2)::DOUBLE AS ad_cost, round(CAST(e.profit_before_ads AS DECIMAL(38,10)), 2)::DOUBLE AS profit_before_ads,
         round(CAST(CASE WHEN e.ad_spend > 0 AND e.gross <> 0 AND e.pread_cm > 0 THEN 1.0 / e.pread_cm END AS DECIMAL(38,10)), 2)::DOUBLE AS break_even_roas,
         CASE s.segment WHEN 'TestMore' THEN 'Test More' WHEN 'PauseAds' THEN 'Pause Ads' ELSE s.segment END AS segment
  FROM economics e JOIN segments s USING (marketplace, period, sku)
  JOIN role_rows n ON n.marketplace = e.marketplace AND n.period = e.period AND n.role = 'current' AND n.sku = e.sku
)
SELECT marketplace, period, sku, profit, gross, segment FROM export WHERE profit < 0
