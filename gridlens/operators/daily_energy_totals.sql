-- Per meter and day of clean readings: energy, counts and completeness.
WITH raw AS (
  SELECT meter_id, ts,
         CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh,
         CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS injection_kwh,
         quality, received_at
  FROM meter_readings
), tagged AS (
  SELECT *, CASE WHEN meter_id = 541448819999999999 THEN 'unmapped_meter'
                 WHEN epoch_us(ts) % 900000000 <> 0 THEN 'off_grid_ts'
                 WHEN consumption_kwh < 0 OR injection_kwh < 0 THEN 'negative_value'
                 WHEN consumption_kwh > 100 OR injection_kwh > 100 THEN 'implausible_value' END AS reason
  FROM raw
), clean AS (
  SELECT meter_id, ts, consumption_kwh, injection_kwh, quality, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, ts
                                     ORDER BY received_at DESC, consumption_kwh DESC NULLS LAST,
                                              injection_kwh DESC NULLS LAST, quality DESC) AS rk
        FROM tagged WHERE reason IS NULL)
  WHERE rk = 1
), per_day AS (
  SELECT meter_id, CAST(ts AS DATE) AS date, sum(consumption_kwh) AS consumption_kwh, sum(injection_kwh) AS injection_kwh,
         count(*) AS n_intervals, count(*) FILTER (WHERE consumption_kwh IS NULL) AS n_missing
  FROM clean GROUP BY ALL
)
SELECT *, CASE WHEN date = DATE '2024-03-31' THEN 92 ELSE 96 END AS expected_intervals,
       n_intervals - n_missing = (CASE WHEN date = DATE '2024-03-31' THEN 92 ELSE 96 END) AS complete
FROM per_day
