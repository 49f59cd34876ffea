-- Active SKUs (units above zero) of every run role.
WITH {run_tables}
SELECT marketplace, period, role, sku, units, gross, profit FROM active
