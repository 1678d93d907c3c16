-- Reference result in DuckDB SQL over the tables registered as views.
SELECT model, count(*) AS failures_count
FROM drive_days WHERE failure = 1
GROUP BY model
ORDER BY failures_count DESC, model ASC NULLS LAST
LIMIT 10
