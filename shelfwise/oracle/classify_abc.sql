WITH so AS (SELECT DISTINCT * FROM sales_orders),
vo AS (
  SELECT so.*, s.warehouse_id AS store_wh, s.region AS store_region,
    CASE WHEN so.requested_qty IS NULL OR so.requested_qty <= 0 THEN 'bad_qty'
         WHEN pr.sku_id IS NULL THEN 'unknown_sku'
         WHEN so.store_id IS NULL OR s.store_id IS NULL THEN 'unknown_store'
         WHEN s.warehouse_id IS NULL OR w.warehouse_id IS NULL THEN 'no_warehouse'
         ELSE 'valid' END AS status
  FROM so
  LEFT JOIN (SELECT DISTINCT sku_id FROM products) pr ON so.sku_id = pr.sku_id
  LEFT JOIN stores s ON so.store_id = s.store_id
  LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id),
o AS (SELECT order_id, sku_id, store_id, store_wh AS warehouse_id, order_date, requested_qty,
             sla_days, delivery_lag_days FROM vo WHERE status = 'valid'),
po AS (SELECT DISTINCT * FROM purchase_orders),
vp AS (
  SELECT po.*,
    CASE WHEN po.ordered_qty <= 0 OR po.received_qty < 0 THEN 'bad_qty'
         WHEN pr.sku_id IS NULL THEN 'unknown_sku'
         WHEN w.warehouse_id IS NULL THEN 'unknown_warehouse'
         WHEN po.received_date < po.order_date THEN 'received_before_order'
         ELSE 'valid' END AS status
  FROM po
  LEFT JOIN (SELECT DISTINCT sku_id FROM products) pr ON po.sku_id = pr.sku_id
  LEFT JOIN warehouses w ON po.warehouse_id = w.warehouse_id),
p AS (SELECT * FROM vp WHERE status = 'valid'),
keys AS (SELECT sku_id, warehouse_id, bool_or(src = 'o') AS has_orders, bool_or(src = 'p') AS has_pos
         FROM (SELECT sku_id, warehouse_id, 'o' AS src FROM o UNION ALL SELECT sku_id, warehouse_id, 'p' FROM p)
         GROUP BY sku_id, warehouse_id),
op AS (SELECT sku_id, warehouse_id, max(opening_stock) AS s0 FROM opening_stock GROUP BY sku_id, warehouse_id),
days AS (SELECT CAST(d AS DATE) AS snapshot_date
         FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)),
dv AS (SELECT pr.sku_id, coalesce(u.units * pr.unit_cost, 0.0) AS demand_value
       FROM products pr LEFT JOIN (SELECT sku_id, sum(requested_qty) AS units FROM o GROUP BY sku_id) u USING (sku_id)),
r AS (SELECT sku_id, demand_value, CAST(row_number() OVER (ORDER BY demand_value DESC, sku_id) AS BIGINT) AS abc_rank,
        count(*) OVER () AS n FROM dv)
SELECT sku_id, demand_value, abc_rank,
  CASE WHEN abc_rank * 5 <= n THEN 'A' WHEN abc_rank * 2 <= n THEN 'B' ELSE 'C' END AS abc_class
FROM r
