-- Per meter: rows, span, days, NULL counts, distinct intervals.
SELECT meter_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS n_days,
       count(*) FILTER (WHERE consumption_kwh IS NULL OR isnan(consumption_kwh)) AS n_null_consumption,
       count(*) FILTER (WHERE injection_kwh IS NULL OR isnan(injection_kwh)) AS n_null_injection,
       count(DISTINCT ts) AS n_distinct_ts
FROM meter_readings GROUP BY meter_id
