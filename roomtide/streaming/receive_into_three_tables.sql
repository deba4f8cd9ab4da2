WITH parsed AS (FROM landed WHERE is_strictly_valid),
entries AS (
    SELECT batch_start, tenth, count(*) AS n, max(ts) AS ts
    FROM parsed WHERE key_type = 0 GROUP BY ALL
)
SELECT 'statistics' AS table_name, sensor_type, ts, sensor_key, tenth AS measurement, voltage
FROM parsed
UNION ALL BY NAME
SELECT 'timeslots' AS table_name, sensor_type, ts, sensor_key, measurement, voltage, slot
FROM parsed WHERE key_type = 0
UNION ALL BY NAME
SELECT 'window' AS table_name, batch.ts, tenth AS measurement, n / sum(n) OVER snapshot AS frequency
FROM (SELECT batch_start, max(ts) AS ts FROM entries GROUP BY ALL) batch
JOIN entries ON entries.batch_start <= batch.batch_start
    AND entries.batch_start > batch.batch_start - INTERVAL 1 HOUR
WINDOW snapshot AS (PARTITION BY batch.batch_start)
QUALIFY n * count(*) OVER snapshot > 5 * sum(n) OVER snapshot
