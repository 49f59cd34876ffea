-- Runs without a completed ledger record.
WITH {run_tables}
SELECT marketplace, period, has_mom, has_yoy FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.marketplace = r.marketplace AND l.period = r.period AND l.status = 'complete')
