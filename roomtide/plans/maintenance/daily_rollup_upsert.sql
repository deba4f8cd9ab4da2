SELECT space_id, sensor_type, ts::DATE AS reading_date, count(*) AS reading_count,
    min(measurement) AS min_value, max(measurement) AS max_value, avg(measurement) AS mean_value,
    max(arrived_at) AS last_arrived_at
FROM usable JOIN sensors USING (sensor_id)
GROUP BY ALL
