WITH p AS (SELECT sku_id, unit_cost, CASE WHEN upper(trim(abc_curve)) IN ('A', 'B', 'C') THEN upper(trim(abc_curve)) END AS curve
           FROM products),
c AS (SELECT coalesce(p.curve, 'none') AS curve, k.sku_id, k.warehouse_id,
        k.theoretical_qty_at_count - k.counted_qty AS short, coalesce(p.unit_cost, 0) AS cost
      FROM physical_counts k LEFT JOIN p USING (sku_id))
SELECT curve, count(DISTINCT (sku_id, warehouse_id)) AS key_count, count(*) AS count_n,
  count(*)::DOUBLE / count(DISTINCT (sku_id, warehouse_id)) AS counts_per_key, count(short) AS measured_n,
  CAST(coalesce(sum(short), 0) AS BIGINT) AS shortfall_units, coalesce(sum(short * cost), 0) AS shortfall_value,
  CASE WHEN count(short) > 0 THEN sum(short)::DOUBLE / count(short) END AS shortfall_per_count
FROM c GROUP BY curve
