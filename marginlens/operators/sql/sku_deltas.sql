-- Per-lens profit, gross and units changes and status of every SKU active in any role.
WITH {run_tables}
SELECT * FROM deltas
