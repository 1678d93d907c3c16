-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY received_at DESC, vault_id DESC NULLS LAST, s5_reallocated_sectors DESC NULLS LAST) AS rn
        FROM dd WHERE day IS NOT NULL
    ) WHERE rn = 1
),
k AS (SELECT serial_number, day, vault_id, s5_reallocated_sectors AS s5 FROM reps WHERE s5_reallocated_sectors IS NOT NULL)
SELECT a.serial_number, a.day, a.vault_id, a.s5, a.s5 - b.s5 AS delta_7d
FROM k a JOIN k b ON a.serial_number = b.serial_number AND b.day = a.day - 7
WHERE a.s5 - b.s5 >= 10
