WITH d AS (SELECT DISTINCT * FROM sales_orders),
h AS (SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS INTEGER) AS lateness_days, count(*) AS rows FROM d GROUP BY 1)
SELECT lateness_days, rows, rows / sum(rows) OVER () AS share,
  sum(rows) OVER (ORDER BY lateness_days ROWS UNBOUNDED PRECEDING) / sum(rows) OVER () AS cumulative_share
FROM h
