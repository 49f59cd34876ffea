-- SKU moves between segments from each shop's previous run to the next.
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
pairs_runs AS (
  SELECT * FROM (
    SELECT marketplace, period, lag(period) OVER (PARTITION BY marketplace ORDER BY period) AS prior_period
    FROM (SELECT DISTINCT marketplace, period FROM segments)
  ) WHERE prior_period IS NOT NULL
)
SELECT x.marketplace, x.period, x.prior_period, coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment,
       count(*) AS sku_count
FROM (
  SELECT p.marketplace, p.period, p.prior_period, s.sku FROM pairs_runs p JOIN segments s ON s.marketplace = p.marketplace AND s.period = p.period
  UNION
  SELECT p.marketplace, p.period, p.prior_period, s.sku FROM pairs_runs p JOIN segments s ON s.marketplace = p.marketplace AND s.period = p.prior_period
) x
LEFT JOIN segments a ON a.marketplace = x.marketplace AND a.period = x.prior_period AND a.sku = x.sku
LEFT JOIN segments b ON b.marketplace = x.marketplace AND b.period = x.period AND b.sku = x.sku
GROUP BY ALL
