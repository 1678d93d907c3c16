-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY received_at DESC, s9_power_on_hours DESC NULLS LAST) AS rn
        FROM dd WHERE day IS NOT NULL
    ) WHERE rn = 1
),
m AS (
    SELECT serial_number, day, s9_power_on_hours AS h,
           (s9_power_on_hours IS NOT NULL AND s9_power_on_hours >= 0 AND s9_power_on_hours <= 1000000) AS valid
    FROM reps
),
n AS (
    SELECT m.*,
        (SELECT max(p.day) FROM m p WHERE p.serial_number = m.serial_number AND p.valid AND p.day < m.day) AS pd,
        (SELECT min(q.day) FROM m q WHERE q.serial_number = m.serial_number AND q.valid AND q.day > m.day) AS nd
    FROM m WHERE NOT valid
),
v AS (
    SELECT n.*, p.h AS ph, q.h AS nh FROM n
    LEFT JOIN m p ON p.serial_number = n.serial_number AND p.day = n.pd
    LEFT JOIN m q ON q.serial_number = n.serial_number AND q.day = n.nd
)
SELECT serial_number, day,
    CASE WHEN pd IS NOT NULL AND nd IS NOT NULL THEN ph + (nh - ph) * (day - pd) / (nd - pd)
         WHEN pd IS NOT NULL THEN ph + 24 * (day - pd)
         WHEN nd IS NOT NULL THEN nh + 24 * (day - nd) END AS hours,
    CASE WHEN pd IS NOT NULL AND nd IS NOT NULL THEN 'interpolated'
         WHEN pd IS NOT NULL OR nd IS NOT NULL THEN 'extrapolated' ELSE 'none' END AS method
FROM v
