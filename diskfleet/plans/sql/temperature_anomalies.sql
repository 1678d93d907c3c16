-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY received_at DESC, vault_id DESC NULLS LAST, s194_temperature_celsius DESC NULLS LAST) AS rn
        FROM dd WHERE day IS NOT NULL AND vault_id IS NOT NULL
    ) WHERE rn = 1
),
t AS (SELECT serial_number, day, vault_id, s194_temperature_celsius AS temperature FROM reps WHERE s194_temperature_celsius IS NOT NULL),
a AS (SELECT vault_id, day, CAST(count(temperature) AS DOUBLE) AS n, sum(temperature) AS s1,
              sum(temperature * temperature) AS s2 FROM t GROUP BY vault_id, day),
s AS (SELECT vault_id, day, s1 / n AS vault_mean,
             sqrt(greatest((n * s2 - s1 * s1) / (n * n), 0.0)) AS vault_std FROM a)
SELECT t.serial_number, t.day, t.vault_id, t.temperature, s.vault_mean, s.vault_std
FROM t JOIN s USING (vault_id, day)
WHERE s.vault_std > 0 AND t.temperature > s.vault_mean + 3 * s.vault_std
