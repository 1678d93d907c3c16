-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
days AS (
    SELECT upper(trim(model)) AS model, day, count(*) AS n, count(*) FILTER (failure = 1) AS f
    FROM disk_days WHERE model IS NOT NULL GROUP BY ALL
),
splits AS ( -- b: days from the split on
    SELECT a.model, a.day, sum(b.n) FILTER (b.day < a.day) AS n1, coalesce(sum(b.f) FILTER (b.day < a.day), 0) AS f1,
           sum(b.n) FILTER (b.day >= a.day) AS n2, sum(b.f) FILTER (b.day >= a.day) AS f2
    FROM days a JOIN days b USING (model) GROUP BY a.model, a.day
    HAVING count(*) FILTER (b.day < a.day) >= 14 AND count(*) FILTER (b.day >= a.day) >= 14 AND sum(b.f) > 0
),
gains AS (
    SELECT *, CASE WHEN f1 > 0 THEN f1 * ln(f1 / n1) ELSE 0 END + CASE WHEN f2 > 0 THEN f2 * ln(f2 / n2) ELSE 0 END
              - (f1 + f2) * ln((f1 + f2) / (n1 + n2)) AS gain
    FROM splits
)
SELECT model, day AS changed_on, f1 / n1 AS rate_before, f2 / n2 AS rate_after, gain FROM gains
WHERE gain >= (SELECT max(gain) FROM gains g WHERE g.model = gains.model) - 1e-9
QUALIFY row_number() OVER (PARTITION BY model ORDER BY day) = 1
