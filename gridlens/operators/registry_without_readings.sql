-- Registered meters without readings, with their cleaned label.
WITH reg_distinct AS (SELECT DISTINCT * FROM meter_registry
), reg_labels AS (
  SELECT meter_id, count(DISTINCT category_label) AS n_labels, max(category_label) AS label
  FROM reg_distinct GROUP BY meter_id
), reg_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC) AS rk FROM reg_distinct)
  WHERE rk = 1
), registry AS (
  SELECT l.meter_id, b.label AS category_label, trim(l.postcode) AS postcode, lower(trim(l.tariff)) AS tariff,
         l.install_date, l.contract_kva, l.updated_at
  FROM reg_latest l JOIN reg_labels b USING (meter_id) WHERE b.n_labels <= 1
)
SELECT m.meter_id, r.category_label
FROM (SELECT DISTINCT meter_id FROM meter_registry WHERE meter_id NOT IN (SELECT meter_id FROM meter_readings)) m
LEFT JOIN registry r USING (meter_id)
