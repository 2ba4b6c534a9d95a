SELECT 'products.supplier_id' AS child, 'suppliers.supplier_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.supplier_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.supplier_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.supplier_id IS NOT NULL AND y.k IS NULL THEN x.supplier_id END) AS dangling_values
FROM products x LEFT JOIN (SELECT DISTINCT supplier_id AS k FROM suppliers) y ON x.supplier_id = y.k UNION ALL SELECT 'purchase_orders.supplier_id' AS child, 'suppliers.supplier_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.supplier_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.supplier_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.supplier_id IS NOT NULL AND y.k IS NULL THEN x.supplier_id END) AS dangling_values
FROM purchase_orders x LEFT JOIN (SELECT DISTINCT supplier_id AS k FROM suppliers) y ON x.supplier_id = y.k UNION ALL SELECT 'sales_orders.sku_id' AS child, 'products.sku_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.sku_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.sku_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.sku_id IS NOT NULL AND y.k IS NULL THEN x.sku_id END) AS dangling_values
FROM sales_orders x LEFT JOIN (SELECT DISTINCT sku_id AS k FROM products) y ON x.sku_id = y.k UNION ALL SELECT 'purchase_orders.sku_id' AS child, 'products.sku_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.sku_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.sku_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.sku_id IS NOT NULL AND y.k IS NULL THEN x.sku_id END) AS dangling_values
FROM purchase_orders x LEFT JOIN (SELECT DISTINCT sku_id AS k FROM products) y ON x.sku_id = y.k UNION ALL SELECT 'opening_stock.sku_id' AS child, 'products.sku_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.sku_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.sku_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.sku_id IS NOT NULL AND y.k IS NULL THEN x.sku_id END) AS dangling_values
FROM opening_stock x LEFT JOIN (SELECT DISTINCT sku_id AS k FROM products) y ON x.sku_id = y.k UNION ALL SELECT 'physical_counts.sku_id' AS child, 'products.sku_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.sku_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.sku_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.sku_id IS NOT NULL AND y.k IS NULL THEN x.sku_id END) AS dangling_values
FROM physical_counts x LEFT JOIN (SELECT DISTINCT sku_id AS k FROM products) y ON x.sku_id = y.k UNION ALL SELECT 'calendar_jitter.sku_id' AS child, 'products.sku_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.sku_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.sku_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.sku_id IS NOT NULL AND y.k IS NULL THEN x.sku_id END) AS dangling_values
FROM calendar_jitter x LEFT JOIN (SELECT DISTINCT sku_id AS k FROM products) y ON x.sku_id = y.k UNION ALL SELECT 'stores.warehouse_id' AS child, 'warehouses.warehouse_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.warehouse_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.warehouse_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.warehouse_id IS NOT NULL AND y.k IS NULL THEN x.warehouse_id END) AS dangling_values
FROM stores x LEFT JOIN (SELECT DISTINCT warehouse_id AS k FROM warehouses) y ON x.warehouse_id = y.k UNION ALL SELECT 'purchase_orders.warehouse_id' AS child, 'warehouses.warehouse_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.warehouse_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.warehouse_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.warehouse_id IS NOT NULL AND y.k IS NULL THEN x.warehouse_id END) AS dangling_values
FROM purchase_orders x LEFT JOIN (SELECT DISTINCT warehouse_id AS k FROM warehouses) y ON x.warehouse_id = y.k UNION ALL SELECT 'opening_stock.warehouse_id' AS child, 'warehouses.warehouse_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.warehouse_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.warehouse_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.warehouse_id IS NOT NULL AND y.k IS NULL THEN x.warehouse_id END) AS dangling_values
FROM opening_stock x LEFT JOIN (SELECT DISTINCT warehouse_id AS k FROM warehouses) y ON x.warehouse_id = y.k UNION ALL SELECT 'physical_counts.warehouse_id' AS child, 'warehouses.warehouse_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.warehouse_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.warehouse_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.warehouse_id IS NOT NULL AND y.k IS NULL THEN x.warehouse_id END) AS dangling_values
FROM physical_counts x LEFT JOIN (SELECT DISTINCT warehouse_id AS k FROM warehouses) y ON x.warehouse_id = y.k UNION ALL SELECT 'sales_orders.store_id' AS child, 'stores.store_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.store_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.store_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.store_id IS NOT NULL AND y.k IS NULL THEN x.store_id END) AS dangling_values
FROM sales_orders x LEFT JOIN (SELECT DISTINCT store_id AS k FROM stores) y ON x.store_id = y.k UNION ALL SELECT 'dispatches.order_id' AS child, 'sales_orders.order_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.order_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.order_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.order_id IS NOT NULL AND y.k IS NULL THEN x.order_id END) AS dangling_values
FROM dispatches x LEFT JOIN (SELECT DISTINCT order_id AS k FROM sales_orders) y ON x.order_id = y.k UNION ALL SELECT 'dispatches.carrier_id' AS child, 'carriers.carrier_id' AS parent, count(*) AS rows, count(*) FILTER (WHERE x.carrier_id IS NULL) AS null_refs,
  count(*) FILTER (WHERE x.carrier_id IS NOT NULL AND y.k IS NULL) AS dangling_rows,
  count(DISTINCT CASE WHEN x.carrier_id IS NOT NULL AND y.k IS NULL THEN x.carrier_id END) AS dangling_values
FROM dispatches x LEFT JOIN (SELECT DISTINCT carrier_id AS k FROM carriers) y ON x.carrier_id = y.k
