WITH located AS (FROM keyed JOIN sensors USING (sensor_id) WHERE sensor_type BETWEEN 0 AND 3)
SELECT sensor_type, place_level, place_id, count(DISTINCT sensor_id) AS sensor_count,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT sensor_type, 'space' AS place_level, space_id AS place_id, sensor_id, ts FROM located
    UNION ALL
    SELECT sensor_type, 'municipality', municipality, sensor_id, ts
    FROM located JOIN spaces USING (space_id)
)
GROUP BY ALL
