-- Reference result in DuckDB SQL over the tables registered as views.
SELECT d.model, d.capacity_bytes, m.capacity_bytes AS catalog_bytes, count(*) AS rows
FROM drive_days d JOIN drive_models m ON d.model = m.model
WHERE d.capacity_bytes IS DISTINCT FROM m.capacity_bytes
GROUP BY d.model, d.capacity_bytes, m.capacity_bytes
