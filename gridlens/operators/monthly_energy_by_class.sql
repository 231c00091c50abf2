-- Per surveyed class and month: energy of corrected readings.
WITH raw AS (
  SELECT meter_id, ts,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS injection_kwh,
         quality, received_at
  FROM meter_readings
), tagged AS (
  SELECT *, CASE WHEN meter_id = 541448819999999999 THEN 'unmapped_meter'
                 WHEN epoch_us(ts) % 900000000 <> 0 THEN 'off_grid_ts'
                 WHEN consumption_kwh < 0 OR injection_kwh < 0 THEN 'negative_value'
                 WHEN consumption_kwh > 100 OR injection_kwh > 100 THEN 'implausible_value' END AS reason
  FROM raw
), clean AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh, quality, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts
                                     ORDER BY received_at DESC, consumption_kwh DESC NULLS LAST,
                                              injection_kwh DESC NULLS LAST, quality DESC) AS rk
        FROM tagged WHERE reason IS NULL)
  WHERE rk = 1
), corr AS (
  SELECT *, CASE WHEN regexp_full_match(trim(interval_start), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                 THEN try_strptime(replace(trim(interval_start), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts_parsed,
            CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
            CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM reading_corrections
), corr_tagged AS (
  SELECT *, CASE WHEN ts_parsed IS NULL THEN 'bad_timestamp'
                 WHEN epoch_us(ts_parsed) % 900000000 <> 0 THEN 'off_grid_ts'
                 WHEN meter_id = 541448819999999999 THEN 'unmapped_meter'
                 WHEN c < 0 OR i < 0 THEN 'negative_value'
                 WHEN c > 100 OR i > 100 THEN 'implausible_value' END AS reject_reason
  FROM corr
), win AS (
  SELECT meter_id, ts_parsed AS ts, c, i, issued_at
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts_parsed
                                     ORDER BY issued_at DESC, c DESC NULLS LAST, i DESC NULLS LAST) AS rk
        FROM corr_tagged WHERE reject_reason IS NULL)
  WHERE rk = 1
), corrected AS (
  SELECT * FROM clean k WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.meter_id = k.meter_id AND w.ts = k.ts)
  UNION ALL
  SELECT meter_id, ts, c, i, 'C', issued_at FROM win
), reg_distinct AS (SELECT DISTINCT * FROM meter_registry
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
SELECT r.category_label AS label, CAST(month(k.ts) AS INT) AS month,
       coalesce(sum(k.consumption_kwh), 0.0) AS consumption_kwh, coalesce(sum(k.injection_kwh), 0.0) AS injection_kwh,
       count(DISTINCT k.meter_id) AS n_meters,
       coalesce(sum(k.consumption_kwh), 0.0) / count(DISTINCT k.meter_id) AS kwh_per_meter
FROM corrected k JOIN registry r USING (meter_id) WHERE r.category_label IS NOT NULL
GROUP BY ALL
