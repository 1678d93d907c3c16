-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY received_at DESC, model DESC NULLS LAST, capacity_bytes DESC NULLS LAST, failure DESC NULLS LAST, vault_id DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST, s5_reallocated_sectors DESC NULLS LAST, s187_reported_uncorrect DESC NULLS LAST, s194_temperature_celsius DESC NULLS LAST, s197_pending_sectors DESC NULLS LAST) AS rn
        FROM dd WHERE day IS NOT NULL
    ) WHERE rn = 1
)
SELECT serial_number, day, model, capacity_bytes, failure, vault_id, s9_power_on_hours, s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius, s197_pending_sectors, received_at FROM reps
