-- Per interval date: late rows and delay statistics in hours.
WITH d AS (SELECT CAST(ts AS DATE) AS date, (epoch_us(received_at) - epoch_us(ts) - 900000000) / 3.6e9 AS delay FROM meter_readings)
SELECT date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 24) AS n_late_1d, count(*) FILTER (WHERE delay > 168) AS n_late_7d,
       max(delay) AS max_delay_hours, avg(delay) AS mean_delay_hours
FROM d GROUP BY date
