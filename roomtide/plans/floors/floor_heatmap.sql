WITH means AS (
    SELECT sensor_id, space_id, x, y, avg(measurement) AS mean_value
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 24 HOURS AND isfinite(x) AND isfinite(y)
    GROUP BY ALL
),
contributions AS (
    SELECT space_id, mean_value, 2 * (floor(x / 2)::BIGINT + step_x) AS grid_x,
        2 * (floor(y / 2)::BIGINT + step_y) AS grid_y,
        (grid_x - x) ^ 2 + (grid_y - y) ^ 2 AS squared_distance
    FROM means, range(-4, 6) along_x(step_x), range(-4, 6) along_y(step_y)
)
SELECT space_id, grid_x, grid_y, count(*) AS sensor_count,
    sum(mean_value / (1 + squared_distance)) / sum(1 / (1 + squared_distance)) AS temperature
FROM contributions
WHERE squared_distance <= 36
GROUP BY ALL
