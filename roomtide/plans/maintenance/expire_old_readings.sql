SELECT sensor_key, sensor_type, hour_start, count(*) AS row_count,
    count(*) FILTER (is_measured) AS value_count,
    min(measurement) FILTER (is_measured) AS min_value,
    max(measurement) FILTER (is_measured) AS max_value,
    avg(measurement) FILTER (is_measured) AS mean_value
FROM keyed, newest_reading
WHERE ts <= now - INTERVAL 365 DAYS
GROUP BY ALL
