-- Per meter: mean injection in hours 6-11 and 12-17.
WITH clean AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS d,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
)
SELECT meter_id, avg(i) FILTER (WHERE hour(ts) BETWEEN 6 AND 11) AS avg_injection_morning,
       avg(i) FILTER (WHERE hour(ts) BETWEEN 12 AND 17) AS avg_injection_afternoon
FROM clean GROUP BY meter_id
