-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY received_at DESC, s5_reallocated_sectors DESC NULLS LAST, s187_reported_uncorrect DESC NULLS LAST, s197_pending_sectors DESC NULLS LAST) AS rn
        FROM dd WHERE day IS NOT NULL
    ) WHERE rn = 1
),
flags AS (
    SELECT serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL GROUP BY serial_number, day
),
units AS (
    SELECT r.serial_number, r.day, f.failed, r.s5_reallocated_sectors AS s5,
           r.s187_reported_uncorrect AS s187, r.s197_pending_sectors AS s197
    FROM reps r JOIN flags f USING (serial_number, day)
),
disk AS (
    SELECT serial_number, max(day) AS last_day, bool_or(failed) AS ever_failed,
           arg_max(failed, day) AS failed_last
    FROM units GROUP BY serial_number
),
banded AS (
    SELECT u.*, CASE
        WHEN NOT d.ever_failed THEN 'healthy'
        WHEN d.failed_last AND d.last_day - u.day BETWEEN 0 AND 7 THEN '0-7'
        WHEN d.failed_last AND d.last_day - u.day BETWEEN 8 AND 14 THEN '8-14'
        WHEN d.failed_last AND d.last_day - u.day BETWEEN 15 AND 30 THEN '15-30' END AS band
    FROM units u JOIN disk d USING (serial_number)
)
SELECT band, count(*) AS disk_days, avg(s5) AS mean_s5, avg(s187) AS mean_s187, avg(s197) AS mean_s197,
       CAST(count(*) FILTER (WHERE s5 > 0) AS DOUBLE) / count(s5) AS share_s5_positive
FROM banded WHERE band IS NOT NULL GROUP BY band
