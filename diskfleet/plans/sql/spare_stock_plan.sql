-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
named AS (SELECT * REPLACE (upper(trim(model)) AS model) FROM disk_days),
rates AS (SELECT model, count(*) FILTER (failure = 1) / count(*) AS rate FROM named WHERE model IS NOT NULL GROUP BY model),
serving AS (
    SELECT * FROM (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY day DESC) = 1)
    WHERE failure IS DISTINCT FROM 1 AND model IS NOT NULL AND day >= (SELECT max(day) FROM disk_days) - 7
),
plan AS (
    SELECT coalesce(upper(trim(v.datacenter)), 'UNREGISTERED') AS datacenter, s.model, count(*) AS disks, count(*) * any_value(r.rate) * 30 AS mean
    FROM serving s JOIN rates r USING (model) LEFT JOIN vaults v USING (vault_id) GROUP BY ALL
)
SELECT datacenter, model, disks, mean AS expected_failures,
       (SELECT min(k) FROM (SELECT k, sum(exp(k * ln(greatest(mean, 1e-300)) - mean - lgamma(k + 1))) OVER (ORDER BY k) AS up_to
                            FROM (SELECT unnest(range(0, 400)) AS k)) WHERE up_to >= 0.95) AS spares
FROM plan
