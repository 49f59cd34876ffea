-- All data-quality warnings of a run, one per code and subject month, with counts per code.
WITH {run_tables}, diag_sheets AS (
  SELECT DISTINCT file_id, sheet_name FROM sheet_list
  WHERE sheet_name IN ('Unmapped Ads', 'Canceled Shipping', 'Orders Without Payout', 'Unmapped Payout')
    AND list_contains(coalesce(columns, []::VARCHAR[]), 'Period')
), usable AS (
  SELECT file_id, sheet_name, row_idx, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(period_code, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(period_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END) AS BIGINT) AS code,
         CASE WHEN sheet_name = 'Unmapped Payout' THEN 0 ELSE CAST(coalesce(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS DOUBLE) END AS amount
  FROM (SELECT DISTINCT * FROM diagnostic_rows)
  WHERE sheet_name IN ('Unmapped Ads', 'Canceled Shipping', 'Orders Without Payout', 'Unmapped Payout')
    AND CASE WHEN regexp_matches(regexp_replace(period_code, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(period_code, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END IS NOT NULL
), totals AS (
  SELECT u.file_id, u.sheet_name, CASE u.code WHEN 1 THEN f.baseline_period WHEN 2 THEN f.period END AS month,
         sum(u.amount) AS amount, count(*) AS row_count
  FROM usable u JOIN diag_sheets ds USING (file_id, sheet_name)
  JOIN (SELECT DISTINCT file_id, period, baseline_period FROM pairs) f USING (file_id)
  WHERE u.code IN (1, 2)
  GROUP BY ALL
),
unmapped_ads_files AS (
  SELECT p.marketplace, p.period, p.file_id, CASE WHEN p.lens = 'mom' THEN 0 ELSE 1 END AS prio
  FROM pairs p JOIN diag_sheets ds ON ds.file_id = p.file_id AND ds.sheet_name = 'Unmapped Ads'
), unmapped_ads_usable AS (
  SELECT file_id, count(*) AS n FROM usable WHERE sheet_name = 'Unmapped Ads' GROUP BY file_id
), unmapped_ads_rows AS (
  SELECT f.marketplace, f.period, f.prio, f.period AS subject_period, 0.0 AS amount, 0 AS row_count
  FROM unmapped_ads_files f LEFT JOIN unmapped_ads_usable u USING (file_id) WHERE u.n IS NULL
  UNION ALL
  SELECT f.marketplace, f.period, f.prio, t.month, t.amount, t.row_count
  FROM unmapped_ads_files f JOIN unmapped_ads_usable u USING (file_id)
  JOIN totals t ON t.file_id = f.file_id AND t.sheet_name = 'Unmapped Ads'
), unmapped_ads AS (
  SELECT marketplace, period, 'unmapped_ads' AS code, subject_period, 'info' AS severity,
         arg_min(amount, prio) AS amount, CAST(arg_min(row_count, prio) AS BIGINT) AS row_count
  FROM unmapped_ads_rows GROUP BY marketplace, period, subject_period
),
canceled_shipping_files AS (
  SELECT p.marketplace, p.period, p.file_id, CASE WHEN p.lens = 'mom' THEN 0 ELSE 1 END AS prio
  FROM pairs p JOIN diag_sheets ds ON ds.file_id = p.file_id AND ds.sheet_name = 'Canceled Shipping'
), canceled_shipping_usable AS (
  SELECT file_id, count(*) AS n FROM usable WHERE sheet_name = 'Canceled Shipping' GROUP BY file_id
), canceled_shipping_rows AS (
  SELECT f.marketplace, f.period, f.prio, f.period AS subject_period, 0.0 AS amount, 0 AS row_count
  FROM canceled_shipping_files f LEFT JOIN canceled_shipping_usable u USING (file_id) WHERE u.n IS NULL
  UNION ALL
  SELECT f.marketplace, f.period, f.prio, t.month, t.amount, t.row_count
  FROM canceled_shipping_files f JOIN canceled_shipping_usable u USING (file_id)
  JOIN totals t ON t.file_id = f.file_id AND t.sheet_name = 'Canceled Shipping'
), canceled_shipping AS (
  SELECT marketplace, period, 'canceled_shipping' AS code, subject_period, 'info' AS severity,
         arg_min(amount, prio) AS amount, CAST(arg_min(row_count, prio) AS BIGINT) AS row_count
  FROM canceled_shipping_rows GROUP BY marketplace, period, subject_period
),
orders_without_payout_files AS (
  SELECT p.marketplace, p.period, p.file_id, CASE WHEN p.lens = 'mom' THEN 0 ELSE 1 END AS prio
  FROM pairs p JOIN diag_sheets ds ON ds.file_id = p.file_id AND ds.sheet_name = 'Orders Without Payout'
), orders_without_payout_usable AS (
  SELECT file_id, count(*) AS n FROM usable WHERE sheet_name = 'Orders Without Payout' GROUP BY file_id
), orders_without_payout_rows AS (
  SELECT f.marketplace, f.period, f.prio, f.period AS subject_period, 0.0 AS amount, 0 AS row_count
  FROM orders_without_payout_files f LEFT JOIN orders_without_payout_usable u USING (file_id) WHERE u.n IS NULL
  UNION ALL
  SELECT f.marketplace, f.period, f.prio, t.month, t.amount, t.row_count
  FROM orders_without_payout_files f JOIN orders_without_payout_usable u USING (file_id)
  JOIN totals t ON t.file_id = f.file_id AND t.sheet_name = 'Orders Without Payout'
), orders_without_payout AS (
  SELECT marketplace, period, 'orders_without_payout' AS code, subject_period, 'info' AS severity,
         arg_min(amount, prio) AS amount, CAST(arg_min(row_count, prio) AS BIGINT) AS row_count
  FROM orders_without_payout_rows GROUP BY marketplace, period, subject_period
),
unmapped_payout_files AS (
  SELECT p.marketplace, p.period, p.file_id, CASE WHEN p.lens = 'mom' THEN 0 ELSE 1 END AS prio
  FROM pairs p JOIN diag_sheets ds ON ds.file_id = p.file_id AND ds.sheet_name = 'Unmapped Payout'
), unmapped_payout_usable AS (
  SELECT file_id, count(*) AS n FROM usable WHERE sheet_name = 'Unmapped Payout' GROUP BY file_id
), unmapped_payout_rows AS (
  SELECT f.marketplace, f.period, f.prio, f.period AS subject_period, 0.0 AS amount, 0 AS row_count
  FROM unmapped_payout_files f LEFT JOIN unmapped_payout_usable u USING (file_id) WHERE u.n IS NULL
  UNION ALL
  SELECT f.marketplace, f.period, f.prio, t.month, t.amount, t.row_count
  FROM unmapped_payout_files f JOIN unmapped_payout_usable u USING (file_id)
  JOIN totals t ON t.file_id = f.file_id AND t.sheet_name = 'Unmapped Payout'
), unmapped_payout AS (
  SELECT marketplace, period, 'unmapped_payout' AS code, subject_period, 'info' AS severity,
         arg_min(amount, prio) AS amount, CAST(arg_min(row_count, prio) AS BIGINT) AS row_count
  FROM unmapped_payout_rows GROUP BY marketplace, period, subject_period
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
owp AS (
  SELECT o.marketplace, o.period, o.subject_period,
         CASE WHEN CASE WHEN g.value > 0 THEN o.amount / g.value END >= 0.1 THEN 'caution' ELSE 'info' END AS severity,
         o.amount, o.row_count
  FROM orders_without_payout o
  LEFT JOIN (SELECT marketplace, period, month, max(value) AS value FROM role_lines r JOIN sources s USING (marketplace, period, role)
             WHERE line_item = 'Total Gross Sale' GROUP BY ALL) g
    ON g.marketplace = o.marketplace AND g.period = o.period AND g.month = o.subject_period
), warnings AS (
  SELECT marketplace, period, code, subject_period, severity, amount, row_count FROM unmapped_ads
  UNION ALL SELECT marketplace, period, code, subject_period, severity, amount, row_count FROM canceled_shipping
  UNION ALL SELECT marketplace, period, 'orders_without_payout', subject_period, severity, amount, row_count FROM owp
  UNION ALL SELECT marketplace, period, code, subject_period, severity, CAST(NULL AS DOUBLE), row_count FROM unmapped_payout
  UNION ALL
  SELECT marketplace, period, 'ad_cost_mapping_gap', period, 'caution', abs(ad) - abs(mapped), CAST(NULL AS BIGINT)
  FROM (SELECT marketplace, period, max(cur) FILTER (WHERE line_item = 'Total AD Cost') AS ad,
               max(cur) FILTER (WHERE line_item = 'AD Cost Mapped') AS mapped FROM by_role GROUP BY ALL)
  WHERE ad IS NOT NULL AND mapped IS NOT NULL
  UNION ALL
  SELECT b.marketplace, b.period, 'unsettled_referral_fee', b.period, 'caution', b.cur, CAST(NULL AS BIGINT)
  FROM by_role b WHERE b.line_item = 'Unsettled Referral Fee' AND b.cur IS NOT NULL
  UNION ALL
  SELECT b.marketplace, b.period, 'yoy_unallocated_credit', CAST(b.period - INTERVAL 12 MONTH AS DATE), 'info', b.yoy, CAST(NULL AS BIGINT)
  FROM by_role b JOIN runs r USING (marketplace, period)
  WHERE r.has_yoy AND b.line_item = 'Unallocated Credit' AND b.yoy IS NOT NULL
  UNION ALL
  SELECT marketplace, period, 'yoy_bridge_residual', CAST(NULL AS DATE), 'caution', profit_change - line_sum, CAST(NULL AS BIGINT)
  FROM recon WHERE lens = 'yoy' AND abs(profit_change - line_sum) > 1.0
), report AS (
  SELECT *, count(*) OVER (PARTITION BY marketplace, period, code) AS code_count FROM warnings
)
SELECT * FROM report
