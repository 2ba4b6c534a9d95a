SELECT lower(trim(count_type)) AS count_type, count(*) AS count_n,
  CAST(sum(theoretical_qty_at_count) AS BIGINT) AS theoretical_sum,
  CAST(sum(counted_qty - theoretical_qty_at_count) AS BIGINT) AS net_variance,
  CAST(sum(abs(counted_qty - theoretical_qty_at_count)) AS BIGINT) AS abs_variance,
  CASE WHEN sum(theoretical_qty_at_count) <> 0 THEN 1 - sum(abs(counted_qty - theoretical_qty_at_count)) / sum(theoretical_qty_at_count) END AS accuracy
FROM physical_counts WHERE counted_qty IS NOT NULL AND theoretical_qty_at_count IS NOT NULL
GROUP BY 1
