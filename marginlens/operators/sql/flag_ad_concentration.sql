-- Rule E3: a SKU takes a fifth of the run's ad spend and is down on every present lens.
WITH {run_tables}
SELECT e.marketplace, e.period, e.sku, 'E' AS rule, 'ad' AS category, 'high' AS severity, 'down' AS direction,
       e.ad_spend, e.ad_spend / t.total_ad_spend AS ad_share, t.total_ad_spend, g.gate
FROM economics e
JOIN (SELECT marketplace, period, sum(ad_spend) AS total_ad_spend FROM economics GROUP BY ALL HAVING sum(ad_spend) > 0) t USING (marketplace, period)
JOIN deltas d USING (marketplace, period, sku)
JOIN gate g USING (marketplace, period)
JOIN runs r USING (marketplace, period)
WHERE e.ad_spend / t.total_ad_spend >= 0.2
  AND (NOT r.has_mom OR coalesce(d.mom_profit_delta <= -g.gate, false))
  AND (NOT r.has_yoy OR coalesce(d.yoy_profit_delta <= -g.gate, false))
