-- Reference result in DuckDB SQL over the tables registered as views.
SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day,
       coalesce(CAST(serial_number.member0 AS VARCHAR), serial_number.member1) AS serial_number,
       model, capacity_bytes,
       coalesce(failure.member0, CASE WHEN regexp_full_match(trim(failure.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(failure.member1), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS failure,
       coalesce(vault_id.member0, CASE WHEN regexp_full_match(trim(vault_id.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(vault_id.member1), '^([+-]?[0-9]+)', 1) AS BIGINT) END) AS vault_id,
       coalesce(s9_power_on_hours.member0, CASE WHEN regexp_full_match(trim(s9_power_on_hours.member1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(s9_power_on_hours.member1) AS DOUBLE) END) AS s9_power_on_hours,
       s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius, s197_pending_sectors, landed_at
FROM drive_days_wrapped
