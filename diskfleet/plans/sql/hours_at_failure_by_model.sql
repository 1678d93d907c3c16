-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number
            ORDER BY day ASC, s9_power_on_hours ASC NULLS LAST, model ASC NULLS FIRST) AS rn
        FROM dd WHERE failure = 1 AND day IS NOT NULL
    ) WHERE rn = 1
)
SELECT model, count(*) AS failed_disks, min(s9_power_on_hours) AS min,
       quantile_disc(s9_power_on_hours, 0.5) AS median, max(s9_power_on_hours) AS max
FROM firsts GROUP BY model
