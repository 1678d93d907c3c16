-- Reference result in DuckDB SQL over the tables registered as views.
{landing_candidates},
merged AS ( -- the merged table without (v = 0) and with (v = 1) the landing feeds
    SELECT * FROM (SELECT * FROM cand, (VALUES (0), (1)) AS versions(v) WHERE v = 1 OR source = 'table')
    WHERE day IS NOT NULL AND serial_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v, serial_number, day ORDER BY arrival_at DESC, prio DESC, model DESC NULLS LAST, capacity_bytes DESC NULLS LAST, failure DESC NULLS LAST, vault_id DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST, s5_reallocated_sectors DESC NULLS LAST, s187_reported_uncorrect DESC NULLS LAST, s194_temperature_celsius DESC NULLS LAST, s197_pending_sectors DESC NULLS LAST) = 1
),
latest AS (
    SELECT * FROM merged
    QUALIFY row_number() OVER (PARTITION BY v, serial_number ORDER BY day DESC, failure DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST, vault_id DESC NULLS LAST, model DESC NULLS LAST) = 1
),
entries AS (
    SELECT v, 'vault_daily_failures' AS report, strftime(day, '%d-%m-%Y') AS date_of_failure, vault_id,
           CAST(NULL AS VARCHAR) AS model, CAST(NULL AS INTEGER) AS failure, count(*) AS n
    FROM merged WHERE failure = 1 GROUP BY v, day, vault_id HAVING count(*) BETWEEN 2 AND 4
    UNION ALL
    SELECT v, 'top_models', NULL, NULL, model, NULL, n FROM (
        SELECT v, model, count(*) AS n FROM merged WHERE failure = 1 GROUP BY v, model
        QUALIFY row_number() OVER (PARTITION BY v ORDER BY count(*) DESC, model NULLS LAST) <= 10)
    UNION ALL
    SELECT v, 'top_vaults', NULL, vault_id, NULL, NULL, n FROM (
        SELECT v, vault_id, count(*) AS n FROM merged WHERE failure = 1 AND vault_id IS NOT NULL GROUP BY v, vault_id
        QUALIFY row_number() OVER (PARTITION BY v ORDER BY count(*) DESC, vault_id) <= 10)
    UNION ALL
    SELECT v, 'power_on_summary', NULL, NULL, NULL, failure, count(s9_power_on_hours)
    FROM latest WHERE failure IN (0, 1) GROUP BY v, failure
)
SELECT report, date_of_failure, vault_id, model, failure,
       max(n) FILTER (v = 0) AS old_value, max(n) FILTER (v = 1) AS new_value
FROM entries GROUP BY ALL
