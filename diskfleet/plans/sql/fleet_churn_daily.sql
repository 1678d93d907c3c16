-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
dated AS (SELECT * FROM dd WHERE day IS NOT NULL),
spans AS (SELECT serial_number, min(day) AS first_day, max(day) AS last_day FROM dated GROUP BY serial_number),
lastfail AS (
    SELECT s.serial_number, s.last_day, bool_or(coalesce(d.failure = 1, false)) AS failed
    FROM spans s JOIN dated d ON d.serial_number = s.serial_number AND d.day = s.last_day
    GROUP BY s.serial_number, s.last_day
),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
a AS (SELECT first_day AS day, count(*) AS added FROM spans GROUP BY first_day),
r AS (SELECT last_day AS day, count(*) AS removed, count(*) FILTER (WHERE failed) AS removed_failed FROM lastfail GROUP BY last_day)
SELECT cal.day, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, coalesce(removed_failed, 0) AS removed_failed
FROM cal LEFT JOIN a USING (day) LEFT JOIN r USING (day)
