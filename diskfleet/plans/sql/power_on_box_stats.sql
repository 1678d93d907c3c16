-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number
            ORDER BY day DESC NULLS LAST, failure DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST,
                     vault_id DESC NULLS LAST, model DESC NULLS LAST) AS rn
        FROM dd
    ) WHERE rn = 1
),
h AS (SELECT failure, s9_power_on_hours AS h FROM latest WHERE failure IN (0, 1) AND s9_power_on_hours IS NOT NULL),
q AS (
    SELECT failure, quantile_disc(h, 0.25) AS p25, quantile_disc(h, 0.5) AS p50, quantile_disc(h, 0.75) AS p75
    FROM h GROUP BY failure
),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q)
SELECT f.failure,
       min(h.h) FILTER (WHERE h.h >= f.lo) AS whisker_low,
       f.p25 AS percentile_25, f.p50 AS percentile_50, f.p75 AS percentile_75,
       max(h.h) FILTER (WHERE h.h <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE h.h < f.lo OR h.h > f.hi) AS outliers
FROM h JOIN f ON h.failure = f.failure
GROUP BY f.failure, f.p25, f.p50, f.p75
ORDER BY f.failure DESC
