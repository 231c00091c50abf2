-- Per meter: mean consumption and injection per clock hour, 0 where an hour has no value.
WITH clean AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS d,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM meter_readings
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
SELECT * FROM profile
