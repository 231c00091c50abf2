-- Per meter: the q = 0.05 quantile of gap-filled consumption, linearly interpolated.
WITH clean AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS d,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
), filled AS (
  SELECT meter_id, ts, c, i,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST) AS rn,
         coalesce(last_value(c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS f
  FROM clean
)
SELECT meter_id, quantile_cont(f, 0.05) AS base_load FROM filled GROUP BY meter_id
