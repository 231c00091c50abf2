-- Per meter: correlation of hourly mean consumption with 1 and 24 wall-clock hours earlier.
WITH clean AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS d,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
), hourly AS (
  SELECT meter_id, date_trunc('hour', ts) AS t, avg(c) AS x FROM clean GROUP BY meter_id, date_trunc('hour', ts)
  HAVING count(c) > 0
), pairs AS (
  SELECT a.meter_id, 1 AS k, a.x AS x, b.x AS y FROM hourly a JOIN hourly b
    ON a.meter_id = b.meter_id AND b.t = a.t - INTERVAL 1 HOUR
  UNION ALL
  SELECT a.meter_id, 24 AS k, a.x, b.x FROM hourly a JOIN hourly b
    ON a.meter_id = b.meter_id AND b.t = a.t - INTERVAL 24 HOUR
), corr AS (
  SELECT meter_id, k,
         CASE WHEN count(*) >= 2 AND max(x) - min(x) > 1e-12 * greatest(abs(max(x)), abs(min(x))) AND max(y) - min(y) > 1e-12 * greatest(abs(max(y)), abs(min(y))) THEN
              covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r
  FROM pairs GROUP BY meter_id, k
)
SELECT m.meter_id, c1.r AS autocorr_1, c24.r AS autocorr_24
FROM (SELECT DISTINCT meter_id FROM clean) m
LEFT JOIN corr c1 ON c1.meter_id = m.meter_id AND c1.k = 1
LEFT JOIN corr c24 ON c24.meter_id = m.meter_id AND c24.k = 24
