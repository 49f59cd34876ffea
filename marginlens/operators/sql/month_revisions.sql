-- What each valid workbook reported for a shop's month, in the order of the files.
WITH {run_tables}, reported AS (
  SELECT v.marketplace, c.period AS month, v.file_id, f.modified_at AS reported_at,
         CAST(round(CAST(sum(c.gross) AS DECIMAL(38,10)), 2) AS DOUBLE) AS gross,
         CAST(round(CAST(sum(c.profit) AS DECIMAL(38,10)), 2) AS DOUBLE) AS profit,
         CAST(round(CAST(sum(c.units) AS DECIMAL(38,10)), 2) AS DOUBLE) AS units
  FROM valid v
  JOIN collapsed c ON c.file_id = v.file_id AND c.period IN (v.current_period, v.baseline_period)
  JOIN pl_files f ON f.file_id = v.file_id
  GROUP BY ALL
)
SELECT marketplace, month, CAST(row_number() OVER w AS INT) AS revision, file_id, reported_at, gross, profit, units,
       round(gross - lag(gross) OVER w, 2) AS gross_change, round(profit - lag(profit) OVER w, 2) AS profit_change,
       round(units - lag(units) OVER w, 2) AS units_change
FROM reported WINDOW w AS (PARTITION BY marketplace, month ORDER BY reported_at, file_id)
