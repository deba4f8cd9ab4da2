SELECT space_id, sensor_type, now AS as_of, count(*) AS reading_count,
    max(measurement) AS max_value, min(measurement) AS min_value, avg(measurement) AS mean_value
FROM usable JOIN sensors USING (sensor_id), newest_reading
WHERE ts > now - INTERVAL 24 HOURS
GROUP BY ALL
