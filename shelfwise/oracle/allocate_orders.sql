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
ev AS (
  SELECT sku_id, warehouse_id, received_date AS d, 0 AS seq, CAST(0 AS BIGINT) AS order_id,
         CAST(sum(coalesce(received_qty, 0)) AS BIGINT) AS r, CAST(0 AS BIGINT) AS q
  FROM p WHERE received_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  GROUP BY sku_id, warehouse_id, received_date
  UNION ALL
  SELECT sku_id, warehouse_id, order_date, 1, order_id, 0, requested_qty
  FROM o WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'),
ev2 AS (
  SELECT ev.*, coalesce(op.s0, 0) AS s0,
    sum(r) OVER w AS rr, sum(q) OVER w AS dd
  FROM ev LEFT JOIN op USING (sku_id, warehouse_id)
  WINDOW w AS (PARTITION BY sku_id, warehouse_id ORDER BY d, seq, order_id ROWS UNBOUNDED PRECEDING)),
ev3 AS (
  SELECT *, greatest(0, max(dd - greatest(s0 + rr, 0)) OVER w) AS lost
  FROM ev2 WINDOW w AS (PARTITION BY sku_id, warehouse_id ORDER BY d, seq, order_id ROWS UNBOUNDED PRECEDING)),
fills AS (
  SELECT order_id, q - (lost - coalesce(lag(lost) OVER (PARTITION BY sku_id, warehouse_id ORDER BY d, seq, order_id), 0)) AS f
  FROM ev3 WHERE seq = 1),
alloc AS (
  SELECT o.order_id, o.sku_id, o.store_id, o.warehouse_id, o.order_date, o.requested_qty,
    CAST(coalesce(fills.f, 0) AS BIGINT) AS fulfilled_qty,
    o.order_date + o.sla_days AS promised_delivery_date,
    CASE WHEN coalesce(fills.f, 0) > 0 THEN o.order_date + o.delivery_lag_days END AS actual_delivery_date
  FROM o LEFT JOIN fills USING (order_id))
SELECT * FROM alloc
