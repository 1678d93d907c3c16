-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
days AS (SELECT DISTINCT serial_number, day FROM dd WHERE day IS NOT NULL),
l AS (SELECT *, lag(day) OVER (PARTITION BY serial_number ORDER BY day) AS prev FROM days)
SELECT serial_number, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS missing_days
FROM l WHERE day - prev > 1
