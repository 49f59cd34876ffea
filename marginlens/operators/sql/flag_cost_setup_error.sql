-- Rule G: a freight, customs or shipping cost above the SKU's gross (full catalog).
WITH {run_tables}
SELECT * FROM (
  SELECT marketplace, period, sku, 'ocean_freight' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, ocean_freight AS cost, gross, abs(ocean_freight) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(ocean_freight) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'customs' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, customs AS cost, gross, abs(customs) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(customs) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'shipping' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, shipping AS cost, gross, abs(shipping) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(shipping) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'order_shipping' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, order_shipping AS cost, gross, abs(order_shipping) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(order_shipping) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'shipping_supply' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, shipping_supply AS cost, gross, abs(shipping_supply) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(shipping_supply) > gross
  UNION ALL
  SELECT marketplace, period, sku, 'return_shipping' AS component, 'G' AS rule, 'data_integrity' AS category, 'medium' AS severity, CAST(NULL AS VARCHAR) AS direction, return_shipping AS cost, gross, abs(return_shipping) / gross AS ratio_to_gross FROM role_rows WHERE role = 'current' AND gross > 0 AND abs(return_shipping) > gross
)
