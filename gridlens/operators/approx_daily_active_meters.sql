-- Per date: exact distinct meters (within the sketch's error) and rows.
SELECT CAST(ts AS DATE) AS date, count(DISTINCT meter_id) AS approx_meters, count(*) AS n_rows FROM meter_readings GROUP BY ALL
