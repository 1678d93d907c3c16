-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT model, serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL AND model IS NOT NULL GROUP BY model, serial_number, day
),
g AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM units GROUP BY model),
r AS (SELECT *, CAST(f AS DOUBLE) / n AS rate FROM g),
s AS (SELECT CAST(sum(f) AS DOUBLE) / sum(n) AS m, var_pop(rate) AS v FROM r),
k AS (SELECT m, CASE WHEN v > 0 AND m * (1 - m) / v - 1 > 0 THEN m * (1 - m) / v - 1 ELSE 0.0 END AS k FROM s)
SELECT model, n AS drive_days, f AS failures, rate * 36500 AS raw_afr,
       (f + m * k) / (n + k) * 36500 AS shrunk_afr
FROM r, k
