-- Reference result in DuckDB SQL over the tables registered as views.
SELECT 'serial_number' AS column,
       count(*) FILTER (WHERE serial_number IS NULL) AS null_struct,
       count(*) FILTER (WHERE serial_number IS NOT NULL AND serial_number.member0 IS NOT NULL) AS in_member0,
       count(*) FILTER (WHERE serial_number IS NOT NULL AND serial_number.member0 IS NULL AND serial_number.member1 IS NOT NULL) AS in_member1,
       CAST(0 AS BIGINT) AS unparsed,
       count(*) FILTER (WHERE serial_number IS NOT NULL AND serial_number.member0 IS NULL AND serial_number.member1 IS NULL) AS empty
FROM drive_days_wrapped
UNION ALL
SELECT 'failure',
       count(*) FILTER (WHERE failure IS NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NOT NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NULL AND failure.member1 IS NOT NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NULL AND failure.member1 IS NOT NULL AND CASE WHEN regexp_full_match(trim(failure.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(failure.member1), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NULL),
       count(*) FILTER (WHERE failure IS NOT NULL AND failure.member0 IS NULL AND failure.member1 IS NULL)
FROM drive_days_wrapped
UNION ALL
SELECT 'vault_id',
       count(*) FILTER (WHERE vault_id IS NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NOT NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NULL AND vault_id.member1 IS NOT NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NULL AND vault_id.member1 IS NOT NULL AND CASE WHEN regexp_full_match(trim(vault_id.member1), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(vault_id.member1), '^([+-]?[0-9]+)', 1) AS BIGINT) END IS NULL),
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id.member0 IS NULL AND vault_id.member1 IS NULL)
FROM drive_days_wrapped
UNION ALL
SELECT 's9_power_on_hours',
       count(*) FILTER (WHERE s9_power_on_hours IS NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL AND s9_power_on_hours.member0 IS NOT NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL AND s9_power_on_hours.member0 IS NULL AND s9_power_on_hours.member1 IS NOT NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL AND s9_power_on_hours.member0 IS NULL AND s9_power_on_hours.member1 IS NOT NULL AND CASE WHEN regexp_full_match(trim(s9_power_on_hours.member1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(s9_power_on_hours.member1) AS DOUBLE) END IS NULL),
       count(*) FILTER (WHERE s9_power_on_hours IS NOT NULL AND s9_power_on_hours.member0 IS NULL AND s9_power_on_hours.member1 IS NULL)
FROM drive_days_wrapped
