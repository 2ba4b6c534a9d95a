SELECT c.warehouse_id, date_trunc('month', c.count_date) AS month, count(*) AS count_n,
  CAST(sum(theoretical_qty_at_count - counted_qty) AS BIGINT) AS shortfall_units,
  sum(coalesce((theoretical_qty_at_count - counted_qty) * pr.unit_cost, 0)) AS shortfall_value,
  CASE WHEN sum(theoretical_qty_at_count) <> 0 THEN sum(theoretical_qty_at_count - counted_qty) / sum(theoretical_qty_at_count) END AS shrink_rate
FROM physical_counts c LEFT JOIN products pr USING (sku_id)
WHERE counted_qty IS NOT NULL AND theoretical_qty_at_count IS NOT NULL GROUP BY ALL
