WITH RECURSIVE means AS (
    SELECT sensor_id, space_id, avg(measurement) AS mean_value
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 7 DAYS
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT sensor_a, sensor_b
    FROM neighbours JOIN means a ON a.sensor_id = sensor_a JOIN means b ON b.sensor_id = sensor_b
    WHERE abs(a.mean_value - b.mean_value) <= 0.500001
),
reachable AS (
    SELECT sensor_id, sensor_id AS member FROM means
    UNION
    SELECT sensor_id, sensor_b FROM reachable JOIN links ON sensor_a = member
)
SELECT sensor_id, space_id, mean_value, min(member) AS zone_id, count(*) AS zone_size
FROM means JOIN reachable USING (sensor_id)
GROUP BY ALL
