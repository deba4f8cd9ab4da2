WITH hours AS (
    SELECT sensor_id, hour_start, avg(measurement) AS mean FROM temperatures GROUP BY ALL
)
SELECT sensor_a, sensor_b, space_id, distance, count(*) AS shared_hours,
    CASE WHEN least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 1e-9
        THEN corr(a.mean, b.mean) END AS correlation
FROM neighbours
JOIN hours a ON a.sensor_id = sensor_a
JOIN hours b ON b.sensor_id = sensor_b AND b.hour_start = a.hour_start
WHERE sensor_a < sensor_b
GROUP BY sensor_a, sensor_b, space_id, distance
HAVING count(*) >= 12
