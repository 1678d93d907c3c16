-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
distinct_rows AS (SELECT DISTINCT * FROM dd),
c AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE date IS NULL) AS null_date,
           count(*) FILTER (WHERE date IS NOT NULL AND day IS NULL) AS bad_date,
           count(*) FILTER (WHERE failure IS NULL) AS null_failure,
           count(*) FILTER (WHERE failure IS NOT NULL AND failure NOT IN (0, 1)) AS bad_failure,
           count(*) FILTER (WHERE vault_id IS NULL) AS null_vault_id,
           count(*) FILTER (WHERE model IS NULL) AS null_model,
           count(*) FILTER (WHERE s9_power_on_hours IS NULL) AS null_hours,
           count(*) FILTER (WHERE s9_power_on_hours < 0 OR s9_power_on_hours > 1000000) AS bad_hours,
           count(*) FILTER (WHERE capacity_bytes = -1) AS unknown_capacity,
           count(*) FILTER (WHERE day IS NOT NULL AND received_at >= CAST(day AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_rows
    FROM dd
),
r AS (SELECT (SELECT count(*) FROM dd) - (SELECT count(*) FROM distinct_rows) AS exact_repeats),
k AS (
    SELECT count(*) AS conflicting_disk_days FROM (
        SELECT serial_number, day FROM distinct_rows WHERE day IS NOT NULL
        GROUP BY serial_number, day HAVING count(*) >= 2
    )
)
SELECT * FROM (
    SELECT 'rows' AS check, rows AS count FROM c
    UNION ALL SELECT 'exact_repeats', exact_repeats FROM r
    UNION ALL SELECT 'null_date', null_date FROM c
    UNION ALL SELECT 'bad_date', bad_date FROM c
    UNION ALL SELECT 'null_failure', null_failure FROM c
    UNION ALL SELECT 'bad_failure', bad_failure FROM c
    UNION ALL SELECT 'null_vault_id', null_vault_id FROM c
    UNION ALL SELECT 'null_model', null_model FROM c
    UNION ALL SELECT 'null_hours', null_hours FROM c
    UNION ALL SELECT 'bad_hours', bad_hours FROM c
    UNION ALL SELECT 'unknown_capacity', unknown_capacity FROM c
    UNION ALL SELECT 'late_rows', late_rows FROM c
    UNION ALL SELECT 'conflicting_disk_days', conflicting_disk_days FROM k
)
