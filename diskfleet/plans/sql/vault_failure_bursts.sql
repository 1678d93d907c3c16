-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
)
SELECT day, vault_id, count(DISTINCT serial_number) AS failed_disks,
       coalesce(list_sort(list_distinct(list(model) FILTER (WHERE model IS NOT NULL))), []::VARCHAR[]) AS models
FROM dd WHERE failure = 1 AND day IS NOT NULL AND vault_id IS NOT NULL
GROUP BY day, vault_id
HAVING count(DISTINCT serial_number) >= 5
