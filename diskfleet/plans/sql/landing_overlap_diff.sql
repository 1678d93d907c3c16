-- Reference result in DuckDB SQL over the tables registered as views.
WITH t AS (
    SELECT * FROM (
        SELECT serial_number, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day, model, failure, vault_id, s9_power_on_hours,
               row_number() OVER (PARTITION BY serial_number, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END ORDER BY received_at DESC, model DESC NULLS LAST, failure DESC NULLS LAST, vault_id DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST) AS rn
        FROM drive_days
    ) WHERE rn = 1 AND day IS NOT NULL
),
w0 AS (SELECT CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day,
       coalesce(CAST(serial_number.member0 AS VARCHAR), serial_number.member1) AS serial_number,
       model, capacity_bytes,
       coalesce(failure.member0, CASE WHEN regexp_full_match(trim(failure.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(failure.member1), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS failure,
       coalesce(vault_id.member0, CASE WHEN regexp_full_match(trim(vault_id.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(vault_id.member1), '^([+-]?[0-9]+)', 1) AS BIGINT) END) AS vault_id,
       coalesce(s9_power_on_hours.member0, CASE WHEN regexp_full_match(trim(s9_power_on_hours.member1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(s9_power_on_hours.member1) AS DOUBLE) END) AS s9_power_on_hours,
       s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius, s197_pending_sectors, landed_at
FROM drive_days_wrapped),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY landed_at DESC, model DESC NULLS LAST, failure DESC NULLS LAST, vault_id DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST) AS rn FROM w0
    ) WHERE rn = 1 AND day IS NOT NULL
),
j AS (
    SELECT t.model AS tm, w.model AS wm, t.failure AS tf, w.failure AS wf, t.vault_id AS tv, w.vault_id AS wv,
           t.s9_power_on_hours AS th, w.s9_power_on_hours AS wh
    FROM t JOIN w ON t.serial_number = w.serial_number AND t.day = w.day
)
SELECT 'model' AS column, count(*) AS common_keys, count(*) FILTER (WHERE tm IS DISTINCT FROM wm) AS differing FROM j
UNION ALL SELECT 'failure', count(*), count(*) FILTER (WHERE tf IS DISTINCT FROM wf) FROM j
UNION ALL SELECT 'vault_id', count(*), count(*) FILTER (WHERE tv IS DISTINCT FROM wv) FROM j
UNION ALL SELECT 's9_power_on_hours', count(*), count(*) FILTER (WHERE th IS DISTINCT FROM wh) FROM j
