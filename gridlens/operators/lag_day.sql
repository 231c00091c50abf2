-- Row 96 positions earlier's values in (ts, consumption, injection) order, 0 if absent or NULL.
WITH clean AS (
  SELECT meter_id, ts,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
)
SELECT meter_id, ts, c AS consumption_kwh, i AS injection_kwh,
       coalesce(lag(c, 96) OVER w, 0.0) AS consumption_lag_96,
       coalesce(lag(i, 96) OVER w, 0.0) AS injection_lag_96
FROM clean
WINDOW w AS (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST)
