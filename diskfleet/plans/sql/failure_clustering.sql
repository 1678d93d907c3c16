-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
final AS (SELECT vault_id, day FROM failures WHERE vault_id IS NOT NULL),
expected AS (
    SELECT vault_id, day, count(*) * (SELECT count(*) FROM final f WHERE f.vault_id = d.vault_id)
           / sum(count(*)) OVER (PARTITION BY vault_id) AS e
    FROM disk_days d WHERE vault_id IS NOT NULL GROUP BY vault_id, day
),
lags AS (SELECT CAST(unnest(range(15)) AS INTEGER) AS lag_days),
by_day AS (SELECT vault_id, day, count(*) AS n FROM final GROUP BY ALL),
sums AS (
    SELECT lag_days,
           coalesce((SELECT sum(CASE WHEN lag_days = 0 THEN a.n * (a.n - 1) // 2 ELSE a.n * b.n END)
                     FROM by_day a JOIN by_day b ON a.vault_id = b.vault_id AND b.day = a.day + lag_days), 0) AS observed,
           coalesce((SELECT sum(a.e * b.e) FROM expected a JOIN expected b ON a.vault_id = b.vault_id AND b.day = a.day + lag_days), 0)
               / CASE WHEN lag_days = 0 THEN 2 ELSE 1 END AS expected
    FROM lags
)
SELECT lag_days, CAST(observed AS BIGINT) AS observed_pairs, expected AS expected_pairs, observed / nullif(expected, 0) AS ratio FROM sums
