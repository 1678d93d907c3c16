-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL GROUP BY serial_number, day
),
disks AS (SELECT serial_number, min(day) AS first_day, bool_or(failed) AS failed, count(*) AS drive_days FROM units GROUP BY serial_number),
g AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, count(*) AS disks, count(*) FILTER (WHERE failed) AS failed_disks,
           CAST(sum(drive_days) AS BIGINT) AS drive_days
    FROM disks GROUP BY cohort
)
SELECT *, CAST(failed_disks AS DOUBLE) / drive_days * 365 * 100 AS afr FROM g
