-- The smallest change that matters per run: max(100, 1% of current profit).
WITH {run_tables}
SELECT marketplace, period, base_profit, gate FROM gate
