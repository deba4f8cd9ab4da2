SELECT sensor_id, count(reading_id) AS reading_count, max(ts) AS last_ts
FROM (FROM range(1, 100001) ids(sensor_id) ANTI JOIN claims USING (sensor_id))
LEFT JOIN keyed USING (sensor_id)
GROUP BY sensor_id
