-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT CAST(floor(s9_power_on_hours / 8760) AS INTEGER) AS age_years, serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL AND s9_power_on_hours >= 0 AND s9_power_on_hours <= 1000000
    GROUP BY age_years, serial_number, day
),
g AS (SELECT age_years, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures FROM units GROUP BY age_years)
SELECT *, CAST(failures AS DOUBLE) / drive_days * 365 * 100 AS afr FROM g
