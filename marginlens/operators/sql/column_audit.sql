-- Missing required SKU-sheet columns and unknown headers per workbook.
WITH pm AS (
  SELECT DISTINCT file_id, coalesce(columns, []::VARCHAR[]) AS cols FROM sheet_list WHERE sheet_name = 'Profit Margin'
)
SELECT file_id,
       list_filter(['date_range', 'sku', 'gross', 'profit', 'units'], lambda r: NOT list_contains(cols, r)) AS missing_required,
       list_filter(cols, lambda c: NOT list_contains(['date_range', 'sku', 'listing_id', 'product_id', 'inventory_id', 'product_name', 'category', 'theme', 'package_type', 'profit', 'gross', 'units', 'orders', 'other_income', 'refund', 'returned_units', 'returned_orders', 'discount', 'shipping', 'referral_fee', 'affiliate', 'refund_admin_fee', 'affiliate_ads', 'promo_fee', 'campaign_fee', 'ad_cost', 'order_shipping', 'shipping_supply', 'return_shipping', 'other_expense', 'cogs', 'ocean_freight', 'customs', 'unit_price', 'fixed_cost_per_unit', 'cogs_per_unit', 'freight_per_unit', 'customs_per_unit', 'shipping_per_unit', 'max_profit_per_unit', 'net_profit_per_unit', 'profit_pct_per_unit', 'return_rate'], c)) AS unknown_columns,
       len(list_filter(['date_range', 'sku', 'gross', 'profit', 'units'], lambda r: NOT list_contains(cols, r))) = 0 AS ok
FROM pm
