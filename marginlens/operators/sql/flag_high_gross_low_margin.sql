-- Rule F: top gross quartile with a bottom-quartile margin.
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
)
SELECT e.marketplace, e.period, e.sku, 'F' AS rule, 'margin' AS category,
       CASE WHEN e.profit_margin_pct < 0 OR e.profit <= 0 THEN 'high' ELSE 'medium' END AS severity,
       CAST(NULL AS VARCHAR) AS direction, e.gross, e.profit_margin_pct AS margin_pct, e.profit, t.gross_p75, t.margin_p25
FROM economics e JOIN thresholds t USING (marketplace, period)
WHERE e.gross >= t.gross_p75 AND e.profit_margin_pct IS NOT NULL AND e.profit_margin_pct < t.margin_p25
