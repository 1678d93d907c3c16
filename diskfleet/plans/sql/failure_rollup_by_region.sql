-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
units AS (
    SELECT coalesce(v.region, 'unregistered') AS region, coalesce(v.datacenter, 'unregistered') AS datacenter,
           dd.vault_id, serial_number, day, bool_or(coalesce(failure = 1, false)) AS failed
    FROM dd LEFT JOIN vaults v ON dd.vault_id = v.vault_id
    WHERE day IS NOT NULL AND dd.vault_id IS NOT NULL
    GROUP BY 1, 2, dd.vault_id, serial_number, day
),
lv AS (
    SELECT 'vault' AS level, region, datacenter, vault_id, serial_number, day, failed FROM units
    UNION ALL SELECT 'datacenter', region, datacenter, NULL, serial_number, day, failed FROM units
    UNION ALL SELECT 'region', region, NULL, NULL, serial_number, day, failed FROM units
    UNION ALL SELECT 'total', NULL, NULL, NULL, serial_number, day, failed FROM units
),
dedup AS (
    SELECT level, region, datacenter, vault_id, serial_number, day, bool_or(failed) AS failed
    FROM lv GROUP BY ALL
)
SELECT level, region, datacenter, CAST(vault_id AS BIGINT) AS vault_id, count(*) AS drive_days,
       count(*) FILTER (WHERE failed) AS failures
FROM dedup GROUP BY level, region, datacenter, vault_id
