-- Per meter and date: channel statistics, shape of consumption and peak hour.
WITH clean AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS d,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
), m AS (
  SELECT meter_id, d, avg(c) AS mc, count(c) AS nc, count(*) AS n, max(c) AS maxc, min(c) AS minc
  FROM clean GROUP BY meter_id, d
), moments AS (
  SELECT k.meter_id, k.d,
         avg(power(k.c - m.mc, 2)) AS m2, avg(power(k.c - m.mc, 3)) AS m3, avg(power(k.c - m.mc, 4)) AS m4
  FROM clean k JOIN m USING (meter_id, d) GROUP BY k.meter_id, k.d
), peak AS (
  SELECT meter_id, d, CAST(hour(ts) AS INT) AS h
  FROM (SELECT meter_id, d, ts, row_number() OVER (PARTITION BY meter_id, d ORDER BY c DESC, ts) AS rk
        FROM clean WHERE c IS NOT NULL) WHERE rk = 1
)
SELECT a.meter_id, a.d AS date,
       avg(c) AS daily_avg_consumption, max(c) AS daily_max_consumption, stddev_samp(c) AS daily_std_consumption,
       avg(i) AS daily_avg_injection, max(i) AS daily_max_injection, stddev_samp(i) AS daily_std_injection,
       coalesce(sum(c), 0) / (coalesce(sum(i), 0) + 1e-6) AS daily_consumption_injection_ratio,
       coalesce(sum(c), 0) - coalesce(sum(i), 0) AS daily_net_consumption,
       any_value(CASE WHEN m.nc = m.n AND m.maxc > m.minc THEN mo.m3 / power(mo.m2, 1.5) END) AS daily_skew_consumption,
       any_value(CASE WHEN m.nc = m.n AND m.maxc > m.minc THEN mo.m4 / power(mo.m2, 2) - 3 END) AS daily_kurt_consumption,
       any_value(p.h) AS daily_peak_hour
FROM clean a JOIN m USING (meter_id, d) JOIN moments mo USING (meter_id, d)
LEFT JOIN peak p USING (meter_id, d)
GROUP BY a.meter_id, a.d
