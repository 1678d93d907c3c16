-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
dated AS (SELECT * FROM dd WHERE day IS NOT NULL),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number
            ORDER BY day DESC NULLS LAST, failure DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST,
                     vault_id DESC NULLS LAST, model DESC NULLS LAST) AS rn,
               min(day) OVER (PARTITION BY serial_number) AS first_day
        FROM dated
    ) WHERE rn = 1
),
disks AS (
    SELECT model, CAST(day - first_day + 1 AS INTEGER) AS t, coalesce(failure = 1, false) AS event
    FROM latest WHERE model IS NOT NULL
),
per_t AS (SELECT model, t, count(*) AS disks, count(*) FILTER (WHERE event) AS events FROM disks GROUP BY model, t),
risk AS (
    SELECT *, CAST(sum(disks) OVER (PARTITION BY model ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS at_risk
    FROM per_t
),
ev AS (SELECT *, 1 - CAST(events AS DOUBLE) / at_risk AS factor FROM risk WHERE events > 0)
SELECT model, t, at_risk, events,
       product(factor) OVER (PARTITION BY model ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM ev
