-- Bridge lines for the package, with shares of the profit change on the mom lens.
WITH {run_tables}, bridge_lines(line_ord, line_item) AS (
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
)
SELECT b.marketplace, b.period, b.lens, b.line_ord, b.line_item, round(CAST(b.current_value - b.baseline_value AS DECIMAL(38,10)), 2)::DOUBLE AS delta,
       round(CAST(CASE WHEN b.lens = 'mom' AND r.profit_change <> 0 THEN (b.current_value - b.baseline_value) / r.profit_change * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS pct_of_profit_change
FROM bridge_rows b JOIN recon r USING (marketplace, period, lens)
