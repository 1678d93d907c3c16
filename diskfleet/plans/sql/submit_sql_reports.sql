-- Reference result in DuckDB SQL over the tables registered as views.
{landing_candidates},
landed AS (SELECT * FROM cand WHERE source = 'wrapped' AND failure = 1)
SELECT 'sql_vault_daily_failures' AS report, strftime(day, '%d-%m-%Y') AS date_of_failure, vault_id,
       CAST(NULL AS VARCHAR) AS model, count(*) AS failures_count, CAST(NULL AS VARCHAR) AS list_of_models
FROM landed GROUP BY day, vault_id HAVING count(*) BETWEEN 2 AND 4
UNION ALL
SELECT * FROM (SELECT 'sql_top_models', NULL, NULL, model, count(*) AS n, NULL
               FROM landed GROUP BY model ORDER BY n DESC, model NULLS LAST LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'sql_top_vaults', NULL, vault_id, NULL, count(*) AS n, coalesce(string_agg(DISTINCT model, ';' ORDER BY model), '')
               FROM landed WHERE vault_id IS NOT NULL GROUP BY vault_id ORDER BY n DESC, vault_id LIMIT 10)
