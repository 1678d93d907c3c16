-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
disks AS (
    SELECT serial_number, max_by(model, day) FILTER (model IS NOT NULL) AS model,
           max(s9_power_on_hours) FILTER (s9_power_on_hours BETWEEN 0 AND 1000000) AS hours
    FROM disk_days GROUP BY serial_number
)
SELECT serial_number, f.day AS failure_day, m.manufacturer, m.model, d.hours, m.warranty_years * 8760 - d.hours AS hours_left
FROM failures f JOIN disks d USING (serial_number) JOIN drive_models m ON upper(trim(d.model)) = upper(trim(m.model))
WHERE d.hours < m.warranty_years * 8760
