-- Rule E2: every SKU profitable before ads but not after.
WITH {run_tables}
SELECT marketplace, period, sku, 'E' AS rule, 'ad' AS category, 'high' AS severity, 'down' AS direction,
       profit_before_ads, profit, ad_spend
FROM economics WHERE profit_before_ads > 0 AND profit <= 0
