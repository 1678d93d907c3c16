-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
kept AS (
    SELECT day, vault_id, count(*) AS n FROM dd WHERE failure = 1
    GROUP BY day, vault_id HAVING count(*) BETWEEN 2 AND 4
)
SELECT day AS date_of_failure, CAST(sum(n) AS BIGINT) AS failures_count
FROM kept WHERE day IS NOT NULL
GROUP BY day ORDER BY day
