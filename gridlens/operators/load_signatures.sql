-- Per meter: the seven load signatures of the gap-filled series.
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
), deltas AS (
  SELECT *, f - lag(f) OVER (PARTITION BY meter_id ORDER BY rn) AS delta FROM filled
), mm AS (
  SELECT meter_id, avg(f) AS mean_f, max(f) AS max_f, min(f) AS min_f,
         avg(f) FILTER (WHERE isodow(ts) >= 6) AS we, avg(f) FILTER (WHERE isodow(ts) < 6) AS wd,
         avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '12:00:00' AND TIME '14:00:00') AS midday,
         avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '15:00:00' AND TIME '18:00:00') AS afternoon,
         avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '18:00:00' AND TIME '21:00:00') AS evening,
         avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '00:00:00' AND TIME '06:00:00') AS night,
         avg(f) FILTER (WHERE CAST(ts AS TIME) BETWEEN TIME '06:00:00' AND TIME '18:00:00') AS day
  FROM filled GROUP BY meter_id
), flags AS (
  SELECT x.meter_id, x.rn,
         coalesce(mm.max_f > mm.min_f AND x.f > mm.mean_f, false) AS above,
         coalesce(x.delta > 0, false) AS rising
  FROM deltas x JOIN mm USING (meter_id)
), grouped AS (
  SELECT *, sum(CASE WHEN above THEN 0 ELSE 1 END) OVER (PARTITION BY meter_id ORDER BY rn) AS ga,
            sum(CASE WHEN rising THEN 0 ELSE 1 END) OVER (PARTITION BY meter_id ORDER BY rn) AS gr
  FROM flags
), ra AS (
  SELECT meter_id, max(n) AS longest_above_mean
  FROM (SELECT meter_id, ga, count(*) AS n FROM grouped WHERE above GROUP BY meter_id, ga) GROUP BY meter_id
), rr AS (
  SELECT meter_id, max(n) AS longest_increase_streak
  FROM (SELECT meter_id, gr, count(*) AS n FROM grouped WHERE rising GROUP BY meter_id, gr) GROUP BY meter_id
), signatures AS (
  SELECT mm.meter_id,
         midday - mean_f AS midday_dip,
         evening - afternoon AS evening_ramp,
         night / (day + 1e-6) AS night_day_ratio,
         we / (wd + 1e-6) AS weekend_load_factor,
         max_f / (mean_f + 1e-6) AS peak_to_avg,
         CAST(coalesce(ra.longest_above_mean, 0) AS BIGINT) AS longest_above_mean,
         CAST(coalesce(rr.longest_increase_streak, 0) AS BIGINT) AS longest_increase_streak
  FROM mm LEFT JOIN ra USING (meter_id) LEFT JOIN rr USING (meter_id)
)
SELECT * FROM signatures
