SELECT space_id, hour_start,
    avg(measurement) FILTER (sensor_type = 0) AS mean_temperature,
    avg(measurement) FILTER (sensor_type = 1) AS mean_humidity,
    avg(measurement) FILTER (sensor_type = 2) AS mean_light,
    avg(measurement) FILTER (sensor_type = 3) AS mean_movement,
    count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count
FROM usable JOIN sensors USING (sensor_id)
GROUP BY ALL
