-- Per meter and clock band: mean gap-filled consumption and row count.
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
SELECT meter_id, 'midday' AS band, avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '12:00:00' AND TIME '14:00:00') AS mean_filled, count(*) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '12:00:00' AND TIME '14:00:00') AS n_rows FROM filled GROUP BY meter_id UNION ALL SELECT meter_id, 'afternoon' AS band, avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '15:00:00' AND TIME '18:00:00') AS mean_filled, count(*) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '15:00:00' AND TIME '18:00:00') AS n_rows FROM filled GROUP BY meter_id UNION ALL SELECT meter_id, 'evening' AS band, avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '18:00:00' AND TIME '21:00:00') AS mean_filled, count(*) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '18:00:00' AND TIME '21:00:00') AS n_rows FROM filled GROUP BY meter_id UNION ALL SELECT meter_id, 'night' AS band, avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '00:00:00' AND TIME '06:00:00') AS mean_filled, count(*) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '00:00:00' AND TIME '06:00:00') AS n_rows FROM filled GROUP BY meter_id UNION ALL SELECT meter_id, 'day' AS band, avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '06:00:00' AND TIME '18:00:00') AS mean_filled, count(*) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '06:00:00' AND TIME '18:00:00') AS n_rows FROM filled GROUP BY meter_id
