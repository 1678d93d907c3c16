-- Reference result in DuckDB SQL over the tables registered as views.
SELECT vault_id, model, count(*) AS failures_count
FROM drive_days WHERE failure = 1 AND vault_id IS NOT NULL AND model IS NOT NULL
GROUP BY vault_id, model
