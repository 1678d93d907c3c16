-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
d AS (
    SELECT serial_number, day, max(s9_power_on_hours) AS hours FROM dd
    WHERE day IS NOT NULL GROUP BY serial_number, day HAVING max(s9_power_on_hours) IS NOT NULL
),
l AS (
    SELECT *, lag(day) OVER w AS prev_day, lag(hours) OVER w AS prev_hours
    FROM d WINDOW w AS (PARTITION BY serial_number ORDER BY day)
)
SELECT serial_number, day, prev_day, hours, prev_hours FROM l WHERE hours < prev_hours
