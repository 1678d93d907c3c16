-- Reference result in DuckDB SQL over the tables registered as views.
WITH dd AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}') THEN CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S.%f') AS DATE) END AS day
    FROM drive_days
),
cat AS (SELECT upper(regexp_replace(trim(model), '\s+', ' ', 'g')) AS canonical_model FROM drive_models),
rows AS (SELECT upper(regexp_replace(trim(model), '\s+', ' ', 'g')) AS canonical_model, serial_number, day FROM dd WHERE model IS NOT NULL)
SELECT canonical_model, count(*) AS rows, count(DISTINCT serial_number) AS disks, min(day) AS first_day, max(day) AS last_day
FROM rows WHERE canonical_model NOT IN (SELECT canonical_model FROM cat)
GROUP BY canonical_model
