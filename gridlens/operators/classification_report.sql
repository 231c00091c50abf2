-- Per-class precision, recall, F1, support, then accuracy, macro and weighted rows.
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
), labelled AS (
  SELECT r.meter_id, r.category_label AS label FROM registry r
  WHERE r.category_label IS NOT NULL AND r.meter_id IN (SELECT meter_id FROM meter_readings)
), flags AS (
  SELECT meter_id,
         coalesce(bool_or(CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END > 0.05), false) AS pv,
         coalesce(bool_or(CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END > 1.5
                          AND CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END < 100), false) AS ev
  FROM meter_readings GROUP BY meter_id
), preds AS (
  SELECT l.meter_id, l.label,
         CASE WHEN pv AND ev THEN 'EV_PV' WHEN pv THEN 'PV_Only' WHEN ev THEN 'EV_Only' ELSE 'Baseline' END AS predicted_label
  FROM labelled l JOIN flags USING (meter_id)
), classes AS (
  SELECT label AS c FROM preds UNION SELECT predicted_label FROM preds
), cm AS (
  SELECT a.c AS label, b.c AS predicted_label,
         (SELECT count(*) FROM preds p WHERE p.label = a.c AND p.predicted_label = b.c) AS n
  FROM classes a, classes b
), per_class AS (
  SELECT c AS class,
         (SELECT count(*) FROM preds WHERE label = c AND predicted_label = c) AS tp,
         (SELECT count(*) FROM preds WHERE label = c) AS support,
         (SELECT count(*) FROM preds WHERE predicted_label = c) AS predicted
  FROM classes
), scores AS (
  SELECT class,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall,
         CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) ELSE 0.0 END AS f1,
         support
  FROM per_class
)
SELECT class, precision, recall, f1, support FROM scores
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT count(*) FILTER (WHERE label = predicted_label) / count(*) FROM preds), (SELECT count(*) FROM preds)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM scores
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM scores
