WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)),
cls AS (SELECT sku_id, CASE WHEN upper(trim(abc_curve)) IN ('A', 'B', 'C') THEN upper(trim(abc_curve)) END AS curve FROM products),
keys AS (SELECT DISTINCT sku_id, warehouse_id FROM physical_counts),
sched AS (SELECT k.sku_id, k.warehouse_id, cls.curve, days.day FROM keys k LEFT JOIN cls USING (sku_id) CROSS JOIN days
          WHERE (cls.curve = 'A') OR (cls.curve = 'B' AND isodow(days.day) = 1) OR (cls.curve = 'C' AND day(days.day) = 1)),
cd AS (SELECT DISTINCT sku_id, warehouse_id, count_date FROM physical_counts),
agg AS (SELECT k.sku_id, k.warehouse_id,
          (SELECT count(*) FROM sched s WHERE s.sku_id = k.sku_id AND s.warehouse_id = k.warehouse_id) AS scheduled,
          (SELECT count(*) FROM sched s JOIN cd ON cd.sku_id = s.sku_id AND cd.warehouse_id = s.warehouse_id AND cd.count_date = s.day
             WHERE s.sku_id = k.sku_id AND s.warehouse_id = k.warehouse_id) AS done,
          (SELECT count(*) FROM cd WHERE cd.sku_id = k.sku_id AND cd.warehouse_id = k.warehouse_id) AS days_counted
        FROM keys k)
SELECT agg.sku_id, agg.warehouse_id, cls.curve, CAST(scheduled AS BIGINT) AS scheduled, CAST(done AS BIGINT) AS done,
  CAST(scheduled - done AS BIGINT) AS missed, CAST(days_counted - done AS BIGINT) AS extra,
  CASE WHEN scheduled > 0 THEN done / scheduled END AS compliance
FROM agg LEFT JOIN cls USING (sku_id)
