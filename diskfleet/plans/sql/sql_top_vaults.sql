-- Reference result in DuckDB SQL over the tables registered as views.
SELECT vault_id, count(*) AS failures_count,
       coalesce(string_agg(DISTINCT model, ';' ORDER BY model), '') AS list_of_models
FROM drive_days WHERE failure = 1 AND vault_id IS NOT NULL
GROUP BY vault_id
ORDER BY failures_count DESC, vault_id ASC
LIMIT 10
