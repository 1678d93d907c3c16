-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN day IS NULL THEN 'date' END,
        CASE WHEN failure IS NULL OR failure NOT IN (0, 1) THEN 'failure' END,
        CASE WHEN vault_id IS NULL THEN 'vault_id' END,
        CASE WHEN model IS NULL OR trim(model) = '' THEN 'model' END,
        CASE WHEN s9_power_on_hours < 0 OR s9_power_on_hours > 1000000 THEN 'hours' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM dd
)
SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours, received_at, reasons
FROM checked WHERE len(reasons) > 0
