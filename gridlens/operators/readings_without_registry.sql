-- Meters with readings and no registry row.
SELECT meter_id, count(*) AS n_rows FROM meter_readings WHERE meter_id NOT IN (SELECT meter_id FROM meter_registry) GROUP BY meter_id
