-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
judged AS (
    SELECT r.*, coalesce(f.day - r.day BETWEEN 1 AND 30, false) AS hit
    FROM disk_days r LEFT JOIN failures f USING (serial_number)
    WHERE r.day <= (SELECT max(day) FROM disk_days) - 30
),
readings AS (
    SELECT unnest(['s5_reallocated_sectors', 's187_reported_uncorrect', 's194_temperature_celsius', 's197_pending_sectors']) AS sensor,
           unnest([s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius, s197_pending_sectors]) AS threshold, hit
    FROM judged
),
sums AS (
    SELECT DISTINCT sensor, threshold, count(*) OVER above AS alerts, count(*) FILTER (hit) OVER above AS hits
    FROM readings WHERE threshold IS NOT NULL
    WINDOW above AS (PARTITION BY sensor ORDER BY threshold DESC)
)
SELECT sensor, threshold, alerts, hits, hits / alerts AS precision,
       hits / nullif((SELECT count(*) FROM judged WHERE hit), 0) AS recall
FROM sums
