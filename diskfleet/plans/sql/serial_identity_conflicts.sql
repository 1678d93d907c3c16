-- Reference result in DuckDB SQL over the tables registered as views.
WITH s AS (
    SELECT serial_number,
           coalesce(list_sort(list_distinct(list(vault_id) FILTER (WHERE vault_id IS NOT NULL))), []::BIGINT[]) AS vault_ids,
           coalesce(list_sort(list_distinct(list(model) FILTER (WHERE model IS NOT NULL))), []::VARCHAR[]) AS models
    FROM drive_days GROUP BY serial_number
)
SELECT * FROM s WHERE len(vault_ids) >= 2 OR len(models) >= 2
