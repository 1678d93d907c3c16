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
r AS (
    SELECT *, max(day) OVER (PARTITION BY serial_number) AS last_day,
           count(*) OVER (PARTITION BY serial_number ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_days
    FROM units
)
SELECT serial_number, day AS failure_day, last_day, later_days FROM r WHERE failed AND day < last_day
