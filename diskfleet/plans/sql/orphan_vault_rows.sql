-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
)
SELECT vault_id, count(*) AS rows, count(DISTINCT serial_number) AS disks,
       count(*) FILTER (WHERE failure = 1) AS failed_rows, min(day) AS first_day, max(day) AS last_day
FROM dd WHERE vault_id IS NOT NULL AND vault_id NOT IN (SELECT vault_id FROM vaults)
GROUP BY vault_id
