-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
)
SELECT serial_number, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS observed_days,
       count(DISTINCT day) FILTER (WHERE failure = 1) AS failure_days,
       min(day) FILTER (WHERE failure = 1) AS first_failure_day,
       max(s9_power_on_hours) FILTER (WHERE s9_power_on_hours <= 1000000) AS max_hours
FROM dd GROUP BY serial_number
