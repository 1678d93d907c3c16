-- Reference result in DuckDB SQL over the tables registered as views.
SELECT model, count(*) AS row_count, count(DISTINCT serial_number) AS disk_count,
       count(*) FILTER (WHERE failure = 1) AS failed_rows
FROM drive_days GROUP BY model
