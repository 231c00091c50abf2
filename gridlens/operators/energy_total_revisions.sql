-- Per date: energy totals from what had arrived seven days after it, and from everything.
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
), final_clean AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts
                                     ORDER BY received_at DESC, consumption_kwh DESC NULLS LAST,
                                              injection_kwh DESC NULLS LAST) AS rk
        FROM tagged WHERE reason IS NULL)
  WHERE rk = 1
), final_win AS (
  SELECT meter_id, ts_parsed AS ts, c, i
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts_parsed
                                     ORDER BY issued_at DESC, c DESC NULLS LAST, i DESC NULLS LAST) AS rk
        FROM corr_tagged WHERE reject_reason IS NULL)
  WHERE rk = 1
), final_rows AS (
  SELECT * FROM final_clean k WHERE NOT EXISTS (SELECT 1 FROM final_win w WHERE w.meter_id = k.meter_id AND w.ts = k.ts)
  UNION ALL
  SELECT * FROM final_win
), early_clean AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts
                                     ORDER BY received_at DESC, consumption_kwh DESC NULLS LAST,
                                              injection_kwh DESC NULLS LAST) AS rk
        FROM tagged WHERE reason IS NULL AND received_at < ts::DATE + INTERVAL 8 DAY)
  WHERE rk = 1
), early_win AS (
  SELECT meter_id, ts_parsed AS ts, c, i
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts_parsed
                                     ORDER BY issued_at DESC, c DESC NULLS LAST, i DESC NULLS LAST) AS rk
        FROM corr_tagged WHERE reject_reason IS NULL AND issued_at < ts_parsed::DATE + INTERVAL 8 DAY)
  WHERE rk = 1
), early_rows AS (
  SELECT * FROM early_clean k WHERE NOT EXISTS (SELECT 1 FROM early_win w WHERE w.meter_id = k.meter_id AND w.ts = k.ts)
  UNION ALL
  SELECT * FROM early_win
)
SELECT f.ts::DATE AS date,
       coalesce(sum(e.consumption_kwh), 0) AS early_consumption_kwh,
       coalesce(sum(f.consumption_kwh), 0) AS final_consumption_kwh,
       coalesce(sum(e.injection_kwh), 0) AS early_injection_kwh,
       coalesce(sum(f.injection_kwh), 0) AS final_injection_kwh,
       count(*) AS n_intervals,
       count(*) FILTER (e.ts IS NULL) AS n_added,
       count(*) FILTER (e.ts IS NOT NULL AND (e.consumption_kwh IS DISTINCT FROM f.consumption_kwh
                                              OR e.injection_kwh IS DISTINCT FROM f.injection_kwh)) AS n_changed
FROM final_rows f LEFT JOIN early_rows e ON e.meter_id = f.meter_id AND e.ts = f.ts
GROUP BY ALL
