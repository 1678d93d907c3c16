-- Reference result in DuckDB SQL over the tables registered as views.
WITH raw AS (
    SELECT model AS raw_model, count(*) AS rows FROM drive_days WHERE model IS NOT NULL GROUP BY model
),
cat AS (SELECT model AS catalog_model, upper(regexp_replace(trim(model), '\s+', ' ', 'g')) AS canonical_model FROM drive_models)
SELECT raw.raw_model, upper(regexp_replace(trim(raw.raw_model), '\s+', ' ', 'g')) AS canonical_model, cat.catalog_model, raw.rows
FROM raw LEFT JOIN cat ON upper(regexp_replace(trim(raw.raw_model), '\s+', ' ', 'g')) = cat.canonical_model
