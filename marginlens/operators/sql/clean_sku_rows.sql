-- Rows with a SKU, additive cells as numbers (junk is 0), per-unit columns dropped.
WITH sheet AS (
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
  WHERE sku IS NOT NULL
)
SELECT file_id, row_idx, period, sku, listing_id, product_id, inventory_id, product_name, category, theme, package_type, CAST(profit AS DOUBLE) AS profit, CAST(gross AS DOUBLE) AS gross, CAST(other_income AS DOUBLE) AS other_income, CAST(refund AS DOUBLE) AS refund, CAST(discount AS DOUBLE) AS discount, CAST(shipping AS DOUBLE) AS shipping, CAST(referral_fee AS DOUBLE) AS referral_fee, CAST(affiliate AS DOUBLE) AS affiliate, CAST(refund_admin_fee AS DOUBLE) AS refund_admin_fee, CAST(affiliate_ads AS DOUBLE) AS affiliate_ads, CAST(promo_fee AS DOUBLE) AS promo_fee, CAST(campaign_fee AS DOUBLE) AS campaign_fee, CAST(ad_cost AS DOUBLE) AS ad_cost, CAST(order_shipping AS DOUBLE) AS order_shipping, CAST(shipping_supply AS DOUBLE) AS shipping_supply, CAST(return_shipping AS DOUBLE) AS return_shipping, CAST(other_expense AS DOUBLE) AS other_expense, CAST(cogs AS DOUBLE) AS cogs, CAST(ocean_freight AS DOUBLE) AS ocean_freight, CAST(customs AS DOUBLE) AS customs, CAST(units AS DOUBLE) AS units, CAST(orders AS DOUBLE) AS orders, CAST(returned_units AS DOUBLE) AS returned_units, CAST(returned_orders AS DOUBLE) AS returned_orders FROM clean
