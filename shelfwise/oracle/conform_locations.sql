SELECT 'warehouse' AS kind, warehouse_id AS location_id, 'CD ' || trim(warehouse_name) AS label, region,
  CAST(NULL AS BIGINT) AS warehouse_id, CAST(NULL AS VARCHAR) AS warehouse_label FROM warehouses
UNION ALL
SELECT 'store', s.store_id, 'Loja ' || trim(s.store_name), s.region, w.warehouse_id, 'CD ' || trim(w.warehouse_name)
FROM stores s LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
