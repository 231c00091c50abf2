-- Maximal runs of missing quarter hours between each meter's first and last clean row.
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
), slots AS (
  SELECT meter_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS slot FROM clean GROUP BY meter_id
), missing AS (
  SELECT s.meter_id, s.slot FROM slots s
  WHERE NOT (CAST(s.slot AS DATE) = DATE '2024-03-31' AND hour(s.slot) = 2)
    AND NOT EXISTS (SELECT 1 FROM clean k WHERE k.meter_id = s.meter_id AND k.ts = s.slot)
), numbered AS (
  SELECT meter_id, slot, row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS rn,
         row_number() OVER (PARTITION BY meter_id ORDER BY slot) - 1 AS k FROM missing
), ex AS (
  SELECT s.meter_id, s.slot, row_number() OVER (PARTITION BY s.meter_id ORDER BY s.slot) AS pos
  FROM slots s WHERE NOT (CAST(s.slot AS DATE) = DATE '2024-03-31' AND hour(s.slot) = 2)
)
SELECT n.meter_id, min(n.slot) AS gap_start, max(n.slot) AS gap_end, count(*) AS n_missing
FROM numbered n JOIN ex USING (meter_id, slot) GROUP BY n.meter_id, ex.pos - n.rn
