-- Reference result in DuckDB SQL over the tables registered as views.
{disk_days},
dates AS (SELECT DISTINCT CAST(received_at AS DATE) AS known_on FROM drive_days),
touched AS (SELECT DISTINCT vault_id, day FROM dated WHERE day IS NOT NULL AND vault_id IS NOT NULL AND failure = 1),
known AS ( -- the version of each disk-day as known on each date
    SELECT d.known_on, r.* FROM dates d JOIN dated r ON CAST(r.received_at AS DATE) <= d.known_on
    WHERE r.day IN (SELECT day FROM touched)
      AND r.serial_number IN (SELECT serial_number FROM dated WHERE failure = 1)
    QUALIFY row_number() OVER (PARTITION BY d.known_on, r.serial_number, r.day ORDER BY r.age DESC) = 1
),
counts AS (
    SELECT t.vault_id, t.day, d.known_on, count(k.serial_number) AS failed_disks
    FROM touched t CROSS JOIN dates d
    LEFT JOIN known k ON k.vault_id = t.vault_id AND k.day = t.day AND k.known_on = d.known_on AND k.failure = 1
    GROUP BY ALL
)
SELECT vault_id, day, known_on, failed_disks FROM counts
QUALIFY failed_disks <> coalesce(lag(failed_disks) OVER (PARTITION BY vault_id, day ORDER BY known_on), 0)
