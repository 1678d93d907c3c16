-- Reference result in DuckDB SQL over the tables registered as views.
{landing_candidates},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY arrival_at DESC, prio DESC, model DESC NULLS LAST, capacity_bytes DESC NULLS LAST, failure DESC NULLS LAST, vault_id DESC NULLS LAST, s9_power_on_hours DESC NULLS LAST, s5_reallocated_sectors DESC NULLS LAST, s187_reported_uncorrect DESC NULLS LAST, s194_temperature_celsius DESC NULLS LAST, s197_pending_sectors DESC NULLS LAST) AS rn
    FROM cand WHERE day IS NOT NULL AND serial_number IS NOT NULL
)
SELECT serial_number, day, model, capacity_bytes, failure, vault_id, s9_power_on_hours,
       s5_reallocated_sectors, s187_reported_uncorrect, s194_temperature_celsius, s197_pending_sectors,
       arrival_at, source
FROM ranked WHERE rn = 1
