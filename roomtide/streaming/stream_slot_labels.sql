SELECT space_id, slot, count(*) AS reading_count, avg(measurement) AS mean_value,
    if(19.5 - avg(measurement) > 1e-9, 'nighttime', 'daytime') AS label
FROM landed JOIN sensors USING (sensor_id)
WHERE is_valid AND key_type = 0
GROUP BY ALL
