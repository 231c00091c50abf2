-- The series of the smallest meter_id, in (ts, consumption, injection) order.
SELECT ts, CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh,
       CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS injection_kwh, received_at
FROM meter_readings WHERE meter_id = (SELECT min(meter_id) FROM meter_readings)
ORDER BY ts, consumption_kwh NULLS FIRST, injection_kwh NULLS FIRST
