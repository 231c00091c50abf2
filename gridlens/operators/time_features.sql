-- Calendar fields of every reading (Monday = 0, ISO week).
SELECT meter_id, ts,
       CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh,
       CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS injection_kwh,
       quality, received_at,
       CAST(hour(ts) AS INT) AS hour_of_day,
       CAST(isodow(ts) - 1 AS INT) AS day_of_week,
       CAST(month(ts) AS INT) AS month,
       CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
       CAST(ts AS DATE) AS date,
       CAST(dayofyear(ts) AS INT) AS day_of_year,
       CAST(weekofyear(ts) AS INT) AS week_of_year
FROM meter_readings
