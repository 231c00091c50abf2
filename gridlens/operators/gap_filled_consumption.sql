-- Forward fill, then backward fill of consumption per meter, and its first difference.
WITH clean AS (
  SELECT meter_id, ts,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
), filled AS (
  SELECT meter_id, ts, c, i,
         coalesce(last_value(c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(c IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS f
  FROM clean
)
SELECT meter_id, ts, c AS consumption_kwh, f AS filled_consumption,
       f - lag(f) OVER (PARTITION BY meter_id ORDER BY ts, c NULLS FIRST, i NULLS FIRST) AS interval_delta
FROM filled
