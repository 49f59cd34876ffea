-- Current-month headline figures of each run's channel, rounded half away from zero.
WITH {run_tables}, kpi AS (
  SELECT marketplace, period, max(cur) FILTER (WHERE line_item = 'Total Gross Sale') AS gross,
         max(cur) FILTER (WHERE line_item = 'Total Profit') AS profit,
         max(cur) FILTER (WHERE line_item = 'Total Sold Units') AS units,
         max(cur) FILTER (WHERE line_item = 'Total Sold Orders') AS orders,
         max(cur) FILTER (WHERE line_item = 'Total AD Cost') AS ad_cost,
         max(cur) FILTER (WHERE line_item = 'Total Affiliate Commission') AS affiliate,
         max(cur) FILTER (WHERE line_item = 'Total Marketplace Shipping Cost') AS shipping,
         max(cur) FILTER (WHERE line_item = 'Total Cost of Goods Sold') AS cogs,
         max(cur) FILTER (WHERE line_item = 'Total Refund') AS refund
  FROM by_role GROUP BY marketplace, period
)
SELECT marketplace, period,
  round(CAST(gross AS DECIMAL(38,10)), 2)::DOUBLE AS gross, round(CAST(profit AS DECIMAL(38,10)), 2)::DOUBLE AS profit,
  CAST(round(CAST(units AS DECIMAL(38,10)), 0) AS BIGINT) AS units, CAST(round(CAST(orders AS DECIMAL(38,10)), 0) AS BIGINT) AS orders,
  round(CAST(abs(ad_cost) AS DECIMAL(38,10)), 2)::DOUBLE AS ad_cost, round(CAST(abs(affiliate) AS DECIMAL(38,10)), 2)::DOUBLE AS affiliate,
  round(CAST(abs(shipping) AS DECIMAL(38,10)), 2)::DOUBLE AS shipping, round(CAST(abs(cogs) AS DECIMAL(38,10)), 2)::DOUBLE AS cogs,
  round(CAST(abs(refund) AS DECIMAL(38,10)), 2)::DOUBLE AS refund,
  round(CAST(CASE WHEN gross <> 0 THEN profit / gross * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS profit_margin_pct,
  round(CAST(CASE WHEN gross <> 0 THEN abs(ad_cost) / gross * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS ad_pct_of_gross,
  round(CAST(CASE WHEN gross <> 0 THEN abs(affiliate) / gross * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS affiliate_pct_of_gross,
  round(CAST(CASE WHEN gross <> 0 THEN abs(refund) / gross * 100 END AS DECIMAL(38,10)), 2)::DOUBLE AS refund_rate_pct
FROM kpi WHERE gross IS NOT NULL AND profit IS NOT NULL
