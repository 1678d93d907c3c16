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
)
SELECT serial_number, day, model, failure, vault_id, s9_power_on_hours FROM latest
