-- Fleet mean net load per clock hour and weekday/weekend, clean readings.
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
)
SELECT CAST(hour(ts) AS INT) AS hour, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend,
       avg(coalesce(consumption_kwh, 0) - coalesce(injection_kwh, 0)) AS avg_net, count(*) AS n_rows
FROM clean WHERE consumption_kwh IS NOT NULL OR injection_kwh IS NOT NULL GROUP BY ALL
