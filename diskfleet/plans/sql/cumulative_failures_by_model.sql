-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT model, day, serial_number, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL AND model IS NOT NULL GROUP BY model, day, serial_number
),
per_day AS (SELECT model, day, count(*) FILTER (WHERE failed) AS failures FROM units GROUP BY model, day)
SELECT model, day, failures,
       CAST(sum(failures) OVER (PARTITION BY model ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_failures
FROM per_day
