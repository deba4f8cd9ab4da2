WITH marked AS (
    SELECT *, measurement IS DISTINCT FROM lag(measurement) OVER series AS starts_run
    FROM keyed
    WHERE sensor_type IN (0, 1) AND is_measured
    WINDOW series AS (PARTITION BY sensor_key, sensor_type ORDER BY ts, reading_id)
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, sensor_key, sensor_type,
    min(ts) AS run_start, max(ts) AS run_end, count(*) AS reading_count,
    min(measurement) AS measurement
FROM (
    SELECT *,
        sum(starts_run::INT) OVER (PARTITION BY sensor_key, sensor_type ORDER BY ts, reading_id)
            AS run
    FROM marked
)
GROUP BY sensor_key, sensor_type, run
HAVING count(*) >= 10 AND max(ts) >= min(ts) + INTERVAL 10 MINUTES
