-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT vault_id, serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd WHERE day IS NOT NULL AND vault_id IS NOT NULL
    GROUP BY vault_id, serial_number, day
),
g AS (SELECT vault_id, count(*) AS drive_days, count(*) FILTER (WHERE failed) AS failures FROM units GROUP BY vault_id)
SELECT g.vault_id, v.datacenter, v.region, g.drive_days, g.failures, CAST(g.failures AS DOUBLE) / g.drive_days * 365 * 100 AS afr
FROM g LEFT JOIN vaults v ON g.vault_id = v.vault_id
