WITH base AS (
  SELECT pr.sku_id, pr.supplier_id, s.promised_lead_time_days AS lead, i AS slot,
    364 - s.promised_lead_time_days - 5 AS span, coalesce(j.jitter_days, 0) AS jit
  FROM products pr JOIN suppliers s ON pr.supplier_id = s.supplier_id
  CROSS JOIN range(0, 12) t(i)
  LEFT JOIN (SELECT sku_id, slot, max(jitter_days) AS jitter_days FROM calendar_jitter GROUP BY ALL) j
    ON j.sku_id = pr.sku_id AND j.slot = t.i),
planned AS (
  SELECT sku_id, supplier_id, CAST(slot AS INTEGER) AS slot, lead,
    DATE '2026-01-01' + CAST(trunc(least(greatest(slot * span / 11.0 + jit, 0), span)) AS INTEGER) AS order_date
  FROM base)
SELECT CAST(row_number() OVER (ORDER BY sku_id, slot) AS BIGINT) AS po_id, sku_id, supplier_id, slot, order_date,
  order_date + CAST(lead AS INTEGER) AS promised_date
FROM planned
