-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
dated AS (SELECT * FROM dd WHERE day IS NOT NULL),
spans AS (SELECT serial_number, min(day) AS first_day, max(day) AS last_day FROM dated GROUP BY serial_number),
finals AS (
    SELECT d.serial_number, s.last_day AS failure_day, min(d.vault_id) AS vault_id, min(d.model) AS model
    FROM dated d JOIN spans s USING (serial_number)
    WHERE d.day = s.last_day AND d.failure = 1 AND d.vault_id IS NOT NULL AND d.model IS NOT NULL
    GROUP BY d.serial_number, s.last_day
),
arrivals AS (
    SELECT DISTINCT d.serial_number, d.vault_id, d.model, s.first_day
    FROM dated d JOIN spans s USING (serial_number)
    WHERE d.day = s.first_day AND d.vault_id IS NOT NULL AND d.model IS NOT NULL
)
SELECT f.serial_number, f.failure_day, f.vault_id, f.model,
       (SELECT min(a.first_day) FROM arrivals a
        WHERE a.vault_id = f.vault_id AND a.model = f.model AND a.serial_number <> f.serial_number
          AND a.first_day BETWEEN f.failure_day + 1 AND f.failure_day + 7) AS replaced_on
FROM finals f
