SELECT municipality, sensor_type,
    time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(15 * step) AS window_start,
    count(*) AS reading_count, max(measurement) AS max_value, min(measurement) AS min_value,
    avg(measurement) AS mean_value
FROM usable JOIN sensors USING (sensor_id) JOIN spaces USING (space_id), range(4) steps(step)
WHERE is_timely
GROUP BY ALL
