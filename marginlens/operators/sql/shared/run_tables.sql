-- From uploaded files to runs, their SKU rows and summary lines, deltas and gates.
catalog AS (
SELECT file_id, marketplace, folder || '/' || file_name AS path, file_name
FROM pl_files
WHERE lower(file_name) LIKE '%.xlsm' AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '.')
), parts AS (
  SELECT file_id, marketplace, path, regexp_matches(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})') AS hit,
         TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 1) AS INT) AS y1, TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 2) AS INT) AS m1,
         TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 3) AS INT) AS y2, TRY_CAST(regexp_extract(file_name, '(\d{4})[._-](\d{2})[_\s]*vs[_\s]*(\d{4})[._-](\d{2})', 4) AS INT) AS m2
  FROM catalog
), periods AS (
  SELECT file_id, marketplace, path,
         CASE WHEN NOT hit THEN 'no_pattern' WHEN NOT (m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12) THEN 'bad_month' END AS reject_reason,
         CASE WHEN hit AND m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12 THEN greatest(make_date(y1, m1, 1), make_date(y2, m2, 1)) END AS current_period,
         CASE WHEN hit AND m1 BETWEEN 1 AND 12 AND m2 BETWEEN 1 AND 12 THEN least(make_date(y1, m1, 1), make_date(y2, m2, 1)) END AS baseline_period
  FROM parts
), lenses AS (
  SELECT *, date_diff('month', baseline_period, current_period) AS gap FROM periods
), named AS (
  SELECT file_id, marketplace, path, current_period, baseline_period,
         CASE WHEN gap = 1 THEN 'mom' ELSE 'yoy' END AS lens
  FROM lenses WHERE reject_reason IS NULL AND gap IN (1, 12)
), sheets_ok AS (
  SELECT file_id FROM (SELECT DISTINCT file_id, sheet_name FROM sheet_list)
  WHERE sheet_name IN ('Profit Margin', 'Summary')
  GROUP BY file_id HAVING count(*) = 2
), starts AS (
  SELECT DISTINCT file_id, unnest(regexp_extract_all(cell, '(\d{2}/\d{2}/\d{4})\s*-\s*\d{2}/\d{2}/\d{4}', 1)) AS s
  FROM (SELECT file_id, unnest(cells) AS cell FROM (SELECT DISTINCT * FROM summary_cells))
), months AS (
  SELECT DISTINCT file_id, make_date(CAST(substr(s, 7, 4) AS INT), CAST(substr(s, 1, 2) AS INT), 1) AS month
  FROM starts WHERE CAST(substr(s, 1, 2) AS INT) BETWEEN 1 AND 12
), valid AS (
  SELECT n.* FROM named n JOIN sheets_ok USING (file_id)
  WHERE EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.current_period)
    AND EXISTS (SELECT 1 FROM months m WHERE m.file_id = n.file_id AND m.month = n.baseline_period)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY marketplace, current_period, lens ORDER BY path, file_id) AS rn FROM valid
),
sheet AS (
  SELECT DISTINCT * FROM sku_sheet
), audit_ok AS (
  SELECT DISTINCT file_id FROM sheet_list
  WHERE sheet_name = 'Profit Margin'
    AND list_has_all(coalesce(columns, []::VARCHAR[]), ['date_range', 'sku', 'gross', 'profit', 'units'])
), clean AS (
  SELECT file_id, row_idx, sku, listing_id, product_id, inventory_id, product_name, category, theme, package_type,
         CASE WHEN regexp_matches(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(date_range, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END AS period,
         coalesce(CASE WHEN regexp_matches(regexp_replace(profit, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(profit, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS profit,
         coalesce(CASE WHEN regexp_matches(regexp_replace(gross, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(gross, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS gross,
         coalesce(CASE WHEN regexp_matches(regexp_replace(other_income, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(other_income, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS other_income,
         coalesce(CASE WHEN regexp_matches(regexp_replace(refund, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(refund, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS refund,
         coalesce(CASE WHEN regexp_matches(regexp_replace(discount, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(discount, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS discount,
         coalesce(CASE WHEN regexp_matches(regexp_replace(shipping, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(shipping, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS shipping,
         coalesce(CASE WHEN regexp_matches(regexp_replace(referral_fee, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(referral_fee, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS referral_fee,
         coalesce(CASE WHEN regexp_matches(regexp_replace(affiliate, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(affiliate, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS affiliate,
         coalesce(CASE WHEN regexp_matches(regexp_replace(refund_admin_fee, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(refund_admin_fee, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS refund_admin_fee,
         coalesce(CASE WHEN regexp_matches(regexp_replace(affiliate_ads, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(affiliate_ads, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS affiliate_ads,
         coalesce(CASE WHEN regexp_matches(regexp_replace(promo_fee, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(promo_fee, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS promo_fee,
         coalesce(CASE WHEN regexp_matches(regexp_replace(campaign_fee, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(campaign_fee, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS campaign_fee,
         coalesce(CASE WHEN regexp_matches(regexp_replace(ad_cost, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(ad_cost, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS ad_cost,
         coalesce(CASE WHEN regexp_matches(regexp_replace(order_shipping, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(order_shipping, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS order_shipping,
         coalesce(CASE WHEN regexp_matches(regexp_replace(shipping_supply, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(shipping_supply, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS shipping_supply,
         coalesce(CASE WHEN regexp_matches(regexp_replace(return_shipping, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(return_shipping, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS return_shipping,
         coalesce(CASE WHEN regexp_matches(regexp_replace(other_expense, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(other_expense, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS other_expense,
         coalesce(CASE WHEN regexp_matches(regexp_replace(cogs, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(cogs, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS cogs,
         coalesce(CASE WHEN regexp_matches(regexp_replace(ocean_freight, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(ocean_freight, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS ocean_freight,
         coalesce(CASE WHEN regexp_matches(regexp_replace(customs, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(customs, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS customs,
         coalesce(CASE WHEN regexp_matches(regexp_replace(units, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(units, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS units,
         coalesce(CASE WHEN regexp_matches(regexp_replace(orders, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(orders, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS orders,
         coalesce(CASE WHEN regexp_matches(regexp_replace(returned_units, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(returned_units, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS returned_units,
         coalesce(CASE WHEN regexp_matches(regexp_replace(returned_orders, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(returned_orders, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) END, 0) AS returned_orders
  FROM sheet
  WHERE sku IS NOT NULL AND file_id IN (SELECT file_id FROM audit_ok)
), bad_files AS (
  SELECT DISTINCT file_id FROM clean WHERE period IS NULL
), collapsed AS (
  SELECT file_id, period, sku,
         arg_min(listing_id, row_idx) FILTER (WHERE listing_id IS NOT NULL) AS listing_id,
         arg_min(product_id, row_idx) FILTER (WHERE product_id IS NOT NULL) AS product_id,
         arg_min(inventory_id, row_idx) FILTER (WHERE inventory_id IS NOT NULL) AS inventory_id,
         arg_min(product_name, row_idx) FILTER (WHERE product_name IS NOT NULL) AS product_name,
         arg_min(category, row_idx) FILTER (WHERE category IS NOT NULL) AS category,
         arg_min(theme, row_idx) FILTER (WHERE theme IS NOT NULL) AS theme,
         arg_min(package_type, row_idx) FILTER (WHERE package_type IS NOT NULL) AS package_type,
         CAST(sum(profit) AS DOUBLE) AS profit,
         CAST(sum(gross) AS DOUBLE) AS gross,
         CAST(sum(other_income) AS DOUBLE) AS other_income,
         CAST(sum(refund) AS DOUBLE) AS refund,
         CAST(sum(discount) AS DOUBLE) AS discount,
         CAST(sum(shipping) AS DOUBLE) AS shipping,
         CAST(sum(referral_fee) AS DOUBLE) AS referral_fee,
         CAST(sum(affiliate) AS DOUBLE) AS affiliate,
         CAST(sum(refund_admin_fee) AS DOUBLE) AS refund_admin_fee,
         CAST(sum(affiliate_ads) AS DOUBLE) AS affiliate_ads,
         CAST(sum(promo_fee) AS DOUBLE) AS promo_fee,
         CAST(sum(campaign_fee) AS DOUBLE) AS campaign_fee,
         CAST(sum(ad_cost) AS DOUBLE) AS ad_cost,
         CAST(sum(order_shipping) AS DOUBLE) AS order_shipping,
         CAST(sum(shipping_supply) AS DOUBLE) AS shipping_supply,
         CAST(sum(return_shipping) AS DOUBLE) AS return_shipping,
         CAST(sum(other_expense) AS DOUBLE) AS other_expense,
         CAST(sum(cogs) AS DOUBLE) AS cogs,
         CAST(sum(ocean_freight) AS DOUBLE) AS ocean_freight,
         CAST(sum(customs) AS DOUBLE) AS customs,
         CAST(sum(units) AS DOUBLE) AS units,
         CAST(sum(orders) AS DOUBLE) AS orders,
         CAST(sum(returned_units) AS DOUBLE) AS returned_units,
         CAST(sum(returned_orders) AS DOUBLE) AS returned_orders,
         count(*) AS n_rows
  FROM clean
  WHERE file_id NOT IN (SELECT file_id FROM bad_files)
  GROUP BY file_id, period, sku
),
sc AS (
  SELECT DISTINCT * FROM summary_cells
), header AS (
  SELECT file_id, CASE WHEN regexp_matches(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END AS period, max(pos) AS pos
  FROM (SELECT file_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS pos FROM sc WHERE row_idx = 0)
  WHERE CASE WHEN regexp_matches(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})') AND CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT) BETWEEN 1 AND 12 THEN make_date(CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 3) AS INT), CAST(regexp_extract(cell, '(\d{2})/(\d{2})/(\d{4})\s*-\s*(\d{2})/(\d{2})/(\d{4})', 1) AS INT), 1) END IS NOT NULL
  GROUP BY ALL
), lines AS (
  SELECT file_id, regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS line_item, arg_max(cells, row_idx) AS cells
  FROM sc WHERE row_idx > 0 AND cells[1] IS NOT NULL AND regexp_replace(cells[1], '^\s+|\s+$', '', 'g') <> ''
  GROUP BY ALL
),
summary_lines AS (
SELECT l.file_id, h.period, l.line_item,
       CASE WHEN regexp_matches(regexp_replace(l.cells[h.pos], '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN CAST(regexp_replace(l.cells[h.pos], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM lines l JOIN header h USING (file_id)
),
pairs AS (
  SELECT marketplace, current_period AS period, lens, file_id, path, baseline_period FROM ranked WHERE rn = 1
), runs AS (
  SELECT marketplace, period,
         bool_or(lens = 'mom') AS has_mom, bool_or(lens = 'yoy') AS has_yoy,
         max(file_id) FILTER (WHERE lens = 'mom') AS mom_file, max(file_id) FILTER (WHERE lens = 'yoy') AS yoy_file
  FROM pairs GROUP BY marketplace, period
), sources AS (
  SELECT marketplace, period, 'current' AS role, period AS month, coalesce(mom_file, yoy_file) AS file_id FROM runs
  UNION ALL
  SELECT marketplace, period, 'mom_baseline', CAST(period - INTERVAL 1 MONTH AS DATE), mom_file FROM runs WHERE has_mom
  UNION ALL
  SELECT marketplace, period, 'yoy_baseline', CAST(period - INTERVAL 12 MONTH AS DATE), yoy_file FROM runs WHERE has_yoy
), role_rows AS (
  SELECT s.marketplace, s.period, s.role, n.* EXCLUDE (file_id, period)
  FROM sources s JOIN collapsed n ON n.file_id = s.file_id AND n.period = s.month
), active AS (
  SELECT marketplace, period, role, sku, units, gross, profit FROM role_rows WHERE units > 0
), aligned AS (
  SELECT marketplace, period, sku,
         max(units) FILTER (WHERE role = 'current') AS cu, max(gross) FILTER (WHERE role = 'current') AS cg, max(profit) FILTER (WHERE role = 'current') AS cp,
         max(units) FILTER (WHERE role = 'mom_baseline') AS mu, max(gross) FILTER (WHERE role = 'mom_baseline') AS mg, max(profit) FILTER (WHERE role = 'mom_baseline') AS mp,
         max(units) FILTER (WHERE role = 'yoy_baseline') AS yu, max(gross) FILTER (WHERE role = 'yoy_baseline') AS yg, max(profit) FILTER (WHERE role = 'yoy_baseline') AS yp
  FROM active GROUP BY marketplace, period, sku
), role_lines AS (
  SELECT s.marketplace, s.period, s.role, l.line_item, l.value
  FROM sources s JOIN summary_lines l ON l.file_id = s.file_id AND l.period = s.month
), by_role AS (
  SELECT marketplace, period, line_item,
         max(value) FILTER (WHERE role = 'current') AS cur,
         max(value) FILTER (WHERE role = 'mom_baseline') AS mom,
         max(value) FILTER (WHERE role = 'yoy_baseline') AS yoy
  FROM role_lines GROUP BY ALL
), economics AS (
  SELECT marketplace, period, sku, theme, units, gross, profit, -ad_cost AS ad_spend, profit - ad_cost AS profit_before_ads,
         CASE WHEN gross <> 0 THEN profit / gross * 100 END AS profit_margin_pct,
         CASE WHEN gross <> 0 THEN (profit - ad_cost) / gross END AS pread_cm
  FROM role_rows WHERE role = 'current' AND units > 0
), deltas AS (
  SELECT a.marketplace, a.period, a.sku, cu AS current_units, cg AS current_gross, cp AS current_profit,
    CASE WHEN r.has_mom THEN CASE WHEN cu IS NOT NULL AND mu IS NOT NULL THEN 'continuing' WHEN cu IS NOT NULL THEN 'new' WHEN mu IS NOT NULL THEN 'lapsed' ELSE 'absent' END END AS mom_status,
    CASE WHEN r.has_mom THEN coalesce(cp, 0) - coalesce(mp, 0) END AS mom_profit_delta,
    CASE WHEN r.has_mom THEN coalesce(cg, 0) - coalesce(mg, 0) END AS mom_gross_delta,
    CASE WHEN r.has_mom THEN coalesce(cu, 0) - coalesce(mu, 0) END AS mom_units_delta,
    CASE WHEN r.has_yoy THEN CASE WHEN cu IS NOT NULL AND yu IS NOT NULL THEN 'continuing' WHEN cu IS NOT NULL THEN 'new' WHEN yu IS NOT NULL THEN 'lapsed' ELSE 'absent' END END AS yoy_status,
    CASE WHEN r.has_yoy THEN coalesce(cp, 0) - coalesce(yp, 0) END AS yoy_profit_delta,
    CASE WHEN r.has_yoy THEN coalesce(cg, 0) - coalesce(yg, 0) END AS yoy_gross_delta,
    CASE WHEN r.has_yoy THEN coalesce(cu, 0) - coalesce(yu, 0) END AS yoy_units_delta
  FROM aligned a JOIN runs r USING (marketplace, period)
), gate AS (
  SELECT r.marketplace, r.period,
         coalesce(tp.cur, sp.sku_profit, 0) AS base_profit,
         greatest(100, 0.01 * abs(coalesce(tp.cur, sp.sku_profit, 0))) AS gate
  FROM runs r
  LEFT JOIN (SELECT marketplace, period, cur FROM by_role WHERE line_item = 'Total Profit') tp USING (marketplace, period)
  LEFT JOIN (SELECT marketplace, period, sum(cp) AS sku_profit FROM aligned GROUP BY ALL) sp USING (marketplace, period)
)
