-- Reference result in DuckDB SQL over the tables registered as views.
SELECT model, count(s9_power_on_hours) AS n,
       quantile_disc(s9_power_on_hours, 0.1) AS p10,
       quantile_disc(s9_power_on_hours, 0.5) AS p50,
       quantile_disc(s9_power_on_hours, 0.9) AS p90
FROM drive_days
WHERE model IS NOT NULL AND s9_power_on_hours >= 0 AND s9_power_on_hours <= 1000000
GROUP BY model
