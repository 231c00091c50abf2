-- Correction interval text as local timestamps, NULL when unreadable.
WITH corr AS (
  SELECT *, CASE WHEN regexp_full_match(trim(interval_start), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                 THEN try_strptime(replace(trim(interval_start), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts_parsed,
            CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS c,
            CASE WHEN isnan(injection_kwh) THEN NULL ELSE injection_kwh END AS i
  FROM reading_corrections
), corr_tagged AS (
  SELECT *, CASE WHEN ts_parsed IS NULL THEN 'bad_timestamp'
                 WHEN epoch_us(ts_parsed) % 900000000 <> 0 THEN 'off_grid_ts'
                 WHEN meter_id = 541448819999999999 THEN 'unmapped_meter'
                 WHEN c < 0 OR i < 0 THEN 'negative_value'
                 WHEN c > 100 OR i > 100 THEN 'implausible_value' END AS reject_reason
  FROM corr
)
SELECT meter_id, interval_start, ts_parsed AS ts FROM corr
