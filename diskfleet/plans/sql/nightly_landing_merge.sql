-- Reference result in DuckDB SQL over the tables registered as views.
{landing_candidates},
best AS ( -- each night's best candidate of a disk-day; null night: the table before
    SELECT serial_number, day, CASE WHEN source <> 'table' THEN CAST(arrival_at AS DATE) END AS night,
           max(epoch_us(arrival_at) * 10 + prio) AS rank
    FROM cand WHERE day IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY ALL
),
seen AS (
    SELECT *, max(rank) OVER (PARTITION BY serial_number, day ORDER BY night NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM best
),
nights AS (
    SELECT night, day, count(*) FILTER (before IS NULL) AS added,
           count(*) FILTER (rank > before) AS replaced, count(*) FILTER (rank <= before) AS kept
    FROM seen GROUP BY night, day
),
sized AS (
    SELECT *, sum(added) OVER (PARTITION BY day ORDER BY night NULLS FIRST) AS day_rows FROM nights
)
SELECT night AS landed_on, day, added, replaced, kept, CAST(day_rows AS BIGINT) AS day_rows
FROM sized WHERE night IS NOT NULL
