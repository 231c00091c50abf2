-- Per meter: repeated intervals, exact resends, conflicting intervals.
WITH raw AS (
  SELECT meter_id, ts,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS injection_kwh,
         quality, received_at
  FROM meter_readings
), rows_k AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh, quality, received_at, count(*) AS k
  FROM raw GROUP BY ALL
), versions AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh, sum(k) AS n, sum(k - 1) AS extra FROM rows_k GROUP BY ALL
), intervals AS (
  SELECT meter_id, ts, sum(n) AS n, sum(extra) AS extra, count(*) AS versions FROM versions GROUP BY meter_id, ts
)
SELECT meter_id, count(*) AS n_intervals_repeated, CAST(sum(extra) AS BIGINT) AS n_exact_extra,
       count(*) FILTER (WHERE versions >= 2) AS n_conflicting_intervals
FROM intervals WHERE n >= 2 GROUP BY meter_id
