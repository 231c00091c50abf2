-- Per meter: daily means (NULLs kept), one-hot usual peak hour, both hourly profiles.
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
), profile AS (
  SELECT meter_id, coalesce(avg(c) FILTER (WHERE hour(ts) = 0), 0.0) AS avg_cons_hour_00,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 1), 0.0) AS avg_cons_hour_01,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 2), 0.0) AS avg_cons_hour_02,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 3), 0.0) AS avg_cons_hour_03,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 4), 0.0) AS avg_cons_hour_04,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 5), 0.0) AS avg_cons_hour_05,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 6), 0.0) AS avg_cons_hour_06,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 7), 0.0) AS avg_cons_hour_07,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 8), 0.0) AS avg_cons_hour_08,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 9), 0.0) AS avg_cons_hour_09,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 10), 0.0) AS avg_cons_hour_10,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 11), 0.0) AS avg_cons_hour_11,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 12), 0.0) AS avg_cons_hour_12,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 13), 0.0) AS avg_cons_hour_13,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 14), 0.0) AS avg_cons_hour_14,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 15), 0.0) AS avg_cons_hour_15,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 16), 0.0) AS avg_cons_hour_16,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 17), 0.0) AS avg_cons_hour_17,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 18), 0.0) AS avg_cons_hour_18,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 19), 0.0) AS avg_cons_hour_19,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 20), 0.0) AS avg_cons_hour_20,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 21), 0.0) AS avg_cons_hour_21,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 22), 0.0) AS avg_cons_hour_22,
         coalesce(avg(c) FILTER (WHERE hour(ts) = 23), 0.0) AS avg_cons_hour_23,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 0), 0.0) AS avg_inj_hour_00,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 1), 0.0) AS avg_inj_hour_01,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 2), 0.0) AS avg_inj_hour_02,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 3), 0.0) AS avg_inj_hour_03,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 4), 0.0) AS avg_inj_hour_04,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 5), 0.0) AS avg_inj_hour_05,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 6), 0.0) AS avg_inj_hour_06,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 7), 0.0) AS avg_inj_hour_07,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 8), 0.0) AS avg_inj_hour_08,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 9), 0.0) AS avg_inj_hour_09,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 10), 0.0) AS avg_inj_hour_10,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 11), 0.0) AS avg_inj_hour_11,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 12), 0.0) AS avg_inj_hour_12,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 13), 0.0) AS avg_inj_hour_13,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 14), 0.0) AS avg_inj_hour_14,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 15), 0.0) AS avg_inj_hour_15,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 16), 0.0) AS avg_inj_hour_16,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 17), 0.0) AS avg_inj_hour_17,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 18), 0.0) AS avg_inj_hour_18,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 19), 0.0) AS avg_inj_hour_19,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 20), 0.0) AS avg_inj_hour_20,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 21), 0.0) AS avg_inj_hour_21,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 22), 0.0) AS avg_inj_hour_22,
         coalesce(avg(i) FILTER (WHERE hour(ts) = 23), 0.0) AS avg_inj_hour_23
  FROM clean GROUP BY meter_id
)
SELECT h.meter_id, daily_avg_consumption, daily_max_consumption, daily_std_consumption, daily_avg_injection, daily_max_injection, daily_std_injection, daily_consumption_injection_ratio, daily_net_consumption, daily_skew_consumption, daily_kurt_consumption,
       [CAST(most_frequent_peak_hour = 0 AS INT), CAST(most_frequent_peak_hour = 1 AS INT), CAST(most_frequent_peak_hour = 2 AS INT), CAST(most_frequent_peak_hour = 3 AS INT), CAST(most_frequent_peak_hour = 4 AS INT), CAST(most_frequent_peak_hour = 5 AS INT), CAST(most_frequent_peak_hour = 6 AS INT), CAST(most_frequent_peak_hour = 7 AS INT), CAST(most_frequent_peak_hour = 8 AS INT), CAST(most_frequent_peak_hour = 9 AS INT), CAST(most_frequent_peak_hour = 10 AS INT), CAST(most_frequent_peak_hour = 11 AS INT), CAST(most_frequent_peak_hour = 12 AS INT), CAST(most_frequent_peak_hour = 13 AS INT), CAST(most_frequent_peak_hour = 14 AS INT), CAST(most_frequent_peak_hour = 15 AS INT), CAST(most_frequent_peak_hour = 16 AS INT), CAST(most_frequent_peak_hour = 17 AS INT), CAST(most_frequent_peak_hour = 18 AS INT), CAST(most_frequent_peak_hour = 19 AS INT), CAST(most_frequent_peak_hour = 20 AS INT), CAST(most_frequent_peak_hour = 21 AS INT), CAST(most_frequent_peak_hour = 22 AS INT), CAST(most_frequent_peak_hour = 23 AS INT)] AS peak_hour_mode,
       [avg_cons_hour_00, avg_cons_hour_01, avg_cons_hour_02, avg_cons_hour_03, avg_cons_hour_04, avg_cons_hour_05, avg_cons_hour_06, avg_cons_hour_07, avg_cons_hour_08, avg_cons_hour_09, avg_cons_hour_10, avg_cons_hour_11, avg_cons_hour_12, avg_cons_hour_13, avg_cons_hour_14, avg_cons_hour_15, avg_cons_hour_16, avg_cons_hour_17, avg_cons_hour_18, avg_cons_hour_19, avg_cons_hour_20, avg_cons_hour_21, avg_cons_hour_22, avg_cons_hour_23] AS avg_cons_hour,
       [avg_inj_hour_00, avg_inj_hour_01, avg_inj_hour_02, avg_inj_hour_03, avg_inj_hour_04, avg_inj_hour_05, avg_inj_hour_06, avg_inj_hour_07, avg_inj_hour_08, avg_inj_hour_09, avg_inj_hour_10, avg_inj_hour_11, avg_inj_hour_12, avg_inj_hour_13, avg_inj_hour_14, avg_inj_hour_15, avg_inj_hour_16, avg_inj_hour_17, avg_inj_hour_18, avg_inj_hour_19, avg_inj_hour_20, avg_inj_hour_21, avg_inj_hour_22, avg_inj_hour_23] AS avg_inj_hour
FROM household h JOIN profile p USING (meter_id)
