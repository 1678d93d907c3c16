-- Reference result in DuckDB SQL over the tables registered as views.
SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day, serial_number, model, capacity_bytes, failure, vault_id,
       s9_power_on_hours, s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius,
       s197_pending_sectors, received_at
FROM drive_days
