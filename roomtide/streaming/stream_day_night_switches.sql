WITH beginnings AS (
    SELECT reading_id, sensor_id, ts, measurement,
        if(measurement >= 20, 'daytime', 'nighttime') AS label
    FROM temperatures
    WHERE is_timely AND (measurement >= 20 OR measurement < 19)
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id)
)
SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS previous_since
FROM beginnings
QUALIFY previous_since IS NOT NULL
