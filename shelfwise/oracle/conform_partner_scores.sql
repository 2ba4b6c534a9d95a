SELECT 'supplier' AS kind, supplier_id AS party_id, trim(supplier_name) AS name, reliability_score AS raw_score,
  CASE WHEN reliability_score IS NOT NULL THEN round(CAST(least(greatest(reliability_score, 0.4), 0.99) AS DECIMAL(18, 9)), 3)::DOUBLE END AS score,
  coalesce(reliability_score < 0.4 OR reliability_score > 0.99, false) AS clamped
FROM suppliers
UNION ALL
SELECT 'carrier', carrier_id, trim(carrier_name), on_time_reliability,
  CASE WHEN on_time_reliability IS NOT NULL THEN round(CAST(least(greatest(on_time_reliability, 0.5), 0.99) AS DECIMAL(18, 9)), 3)::DOUBLE END,
  coalesce(on_time_reliability < 0.5 OR on_time_reliability > 0.99, false)
FROM carriers
