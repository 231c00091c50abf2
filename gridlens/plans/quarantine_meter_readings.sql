-- Raw readings that fail validation, with the first reason that applies.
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
)
SELECT meter_id, ts, consumption_kwh, injection_kwh, quality, received_at, reason FROM tagged WHERE reason IS NOT NULL
