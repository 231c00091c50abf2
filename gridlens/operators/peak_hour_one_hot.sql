-- Per meter: usual peak hour and its 24 indicator columns.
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
), daily AS (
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
), peakcount AS (
  SELECT meter_id, daily_peak_hour AS h, count(*) AS k FROM daily WHERE daily_peak_hour IS NOT NULL
  GROUP BY meter_id, daily_peak_hour
), usual AS (
  SELECT meter_id, h FROM (SELECT meter_id, h, row_number() OVER (PARTITION BY meter_id ORDER BY k DESC, h) AS rk
                           FROM peakcount) WHERE rk = 1
), household AS (
  SELECT dl.meter_id, avg(daily_avg_consumption) AS daily_avg_consumption, avg(daily_max_consumption) AS daily_max_consumption, avg(daily_std_consumption) AS daily_std_consumption, avg(daily_avg_injection) AS daily_avg_injection, avg(daily_max_injection) AS daily_max_injection, avg(daily_std_injection) AS daily_std_injection, avg(daily_consumption_injection_ratio) AS daily_consumption_injection_ratio, avg(daily_net_consumption) AS daily_net_consumption, avg(daily_skew_consumption) AS daily_skew_consumption, avg(daily_kurt_consumption) AS daily_kurt_consumption,
         CAST(coalesce(any_value(u.h), -1) AS INT) AS most_frequent_peak_hour
  FROM daily dl LEFT JOIN usual u USING (meter_id) GROUP BY dl.meter_id
)
SELECT meter_id, most_frequent_peak_hour, CAST(most_frequent_peak_hour = 0 AS INT) AS peak_hour_mode_00, CAST(most_frequent_peak_hour = 1 AS INT) AS peak_hour_mode_01, CAST(most_frequent_peak_hour = 2 AS INT) AS peak_hour_mode_02, CAST(most_frequent_peak_hour = 3 AS INT) AS peak_hour_mode_03, CAST(most_frequent_peak_hour = 4 AS INT) AS peak_hour_mode_04, CAST(most_frequent_peak_hour = 5 AS INT) AS peak_hour_mode_05, CAST(most_frequent_peak_hour = 6 AS INT) AS peak_hour_mode_06, CAST(most_frequent_peak_hour = 7 AS INT) AS peak_hour_mode_07, CAST(most_frequent_peak_hour = 8 AS INT) AS peak_hour_mode_08, CAST(most_frequent_peak_hour = 9 AS INT) AS peak_hour_mode_09, CAST(most_frequent_peak_hour = 10 AS INT) AS peak_hour_mode_10, CAST(most_frequent_peak_hour = 11 AS INT) AS peak_hour_mode_11, CAST(most_frequent_peak_hour = 12 AS INT) AS peak_hour_mode_12, CAST(most_frequent_peak_hour = 13 AS INT) AS peak_hour_mode_13, CAST(most_frequent_peak_hour = 14 AS INT) AS peak_hour_mode_14, CAST(most_frequent_peak_hour = 15 AS INT) AS peak_hour_mode_15, CAST(most_frequent_peak_hour = 16 AS INT) AS peak_hour_mode_16, CAST(most_frequent_peak_hour = 17 AS INT) AS peak_hour_mode_17, CAST(most_frequent_peak_hour = 18 AS INT) AS peak_hour_mode_18, CAST(most_frequent_peak_hour = 19 AS INT) AS peak_hour_mode_19, CAST(most_frequent_peak_hour = 20 AS INT) AS peak_hour_mode_20, CAST(most_frequent_peak_hour = 21 AS INT) AS peak_hour_mode_21, CAST(most_frequent_peak_hour = 22 AS INT) AS peak_hour_mode_22, CAST(most_frequent_peak_hour = 23 AS INT) AS peak_hour_mode_23
FROM household
