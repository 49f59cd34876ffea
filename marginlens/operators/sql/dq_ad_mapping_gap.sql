-- Current-month ad cost not mapped to products, where both summary lines exist.
WITH {run_tables}
SELECT marketplace, period, 'ad_cost_mapping_gap' AS code, period AS subject_period, 'caution' AS severity,
       abs(ad) - abs(mapped) AS amount, abs(ad) AS total_ad_cost, abs(mapped) AS mapped_ad_cost
FROM (SELECT marketplace, period,
             max(cur) FILTER (WHERE line_item = 'Total AD Cost') AS ad,
             max(cur) FILTER (WHERE line_item = 'AD Cost Mapped') AS mapped
      FROM by_role GROUP BY ALL)
WHERE ad IS NOT NULL AND mapped IS NOT NULL
