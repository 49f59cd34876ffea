-- Volume, price, new and lapsed effects of each present lens's active gross change.
WITH {run_tables}, per_lens AS (
  SELECT marketplace, period, 'mom' AS lens, cu AS u2, cg AS g2, mu AS u1, mg AS g1 FROM aligned
  UNION ALL SELECT marketplace, period, 'yoy', cu, cg, yu, yg FROM aligned
), sums AS (
  SELECT marketplace, period, lens,
         sum((u2 - u1) * (g1 / u1)) FILTER (WHERE u1 IS NOT NULL AND u2 IS NOT NULL) AS volume_effect,
         sum((g2 / u2 - g1 / u1) * u2) FILTER (WHERE u1 IS NOT NULL AND u2 IS NOT NULL) AS price_effect,
         sum(g2) FILTER (WHERE u1 IS NULL AND u2 IS NOT NULL) AS new_effect,
         sum(-g1) FILTER (WHERE u1 IS NOT NULL AND u2 IS NULL) AS lapsed_effect,
         sum(coalesce(g2, 0)) - sum(coalesce(g1, 0)) AS total_change
  FROM per_lens GROUP BY ALL
), bridge AS (
  SELECT p.marketplace, p.period, p.lens, p.baseline_period,
         coalesce(s.total_change, 0) AS total_change, coalesce(s.volume_effect, 0) AS volume_effect,
         coalesce(s.price_effect, 0) AS price_effect, coalesce(s.new_effect, 0) AS new_effect,
         coalesce(s.lapsed_effect, 0) AS lapsed_effect
  FROM pairs p LEFT JOIN sums s USING (marketplace, period, lens)
)
SELECT *, total_change - (volume_effect + price_effect + new_effect + lapsed_effect) AS residual,
       abs(total_change - (volume_effect + price_effect + new_effect + lapsed_effect)) <= 0.01 AS reconciles
FROM bridge
