-- Competition ranks of each run's active SKUs by gross, profit and margin.
WITH {run_tables}
SELECT marketplace, period, sku,
       rank() OVER (PARTITION BY marketplace, period ORDER BY gross DESC) AS gross_rank,
       rank() OVER (PARTITION BY marketplace, period ORDER BY profit DESC) AS profit_rank,
       CASE WHEN profit_margin_pct IS NOT NULL THEN rank() OVER (PARTITION BY marketplace, period ORDER BY profit_margin_pct DESC NULLS LAST) END AS margin_rank
FROM economics
