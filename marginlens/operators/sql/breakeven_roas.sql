-- Break-even return on ad spend of each active SKU that spends on ads at a positive pre-ad margin.
WITH {run_tables}
SELECT marketplace, period, sku,
       CASE WHEN ad_spend > 0 AND gross <> 0 AND pread_cm > 0 THEN 1.0 / pread_cm END AS break_even_roas
FROM economics
