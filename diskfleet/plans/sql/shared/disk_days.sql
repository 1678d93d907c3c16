WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day,
           row_number() OVER (ORDER BY received_at, date NULLS FIRST, model NULLS FIRST, capacity_bytes NULLS FIRST,
               failure NULLS FIRST, vault_id NULLS FIRST, s9_power_on_hours NULLS FIRST, s5_reallocated_sectors NULLS FIRST,
               s187_reported_uncorrect NULLS FIRST, s194_temperature_celsius NULLS FIRST, s197_pending_sectors NULLS FIRST) AS age
    FROM drive_days
),
disk_days AS ( -- the version of each disk-day received last
    SELECT * FROM dated WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY serial_number, day ORDER BY age DESC) = 1
),
failures AS ( -- disks that failed on their latest day
    SELECT * FROM (SELECT * FROM disk_days QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY day DESC) = 1)
    WHERE failure = 1
)