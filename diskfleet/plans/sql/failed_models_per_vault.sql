-- Reference result in DuckDB SQL over the tables registered as views.
SELECT vault_id, count(*) AS failures_count,
       coalesce(list_sort(list_distinct(list(model) FILTER (WHERE model IS NOT NULL))), []::VARCHAR[]) AS models
FROM drive_days WHERE failure = 1 AND vault_id IS NOT NULL
GROUP BY vault_id
