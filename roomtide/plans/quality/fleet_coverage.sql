SELECT municipality, privacy, count(DISTINCT space_id) AS space_count,
    count(sensor_id) AS sensor_count,
    count(*) FILTER (last_ts > now - INTERVAL 24 HOURS) AS reporting_count,
    count(*) FILTER (last_ts <= now - INTERVAL 24 HOURS) AS silent_count,
    count(sensor_id) FILTER (last_ts IS NULL) AS never_count
FROM (SELECT DISTINCT * FROM spaces)
    LEFT JOIN sensors USING (space_id)
    LEFT JOIN (SELECT sensor_id, max(ts) AS last_ts FROM keyed GROUP BY ALL) USING (sensor_id),
    newest_reading
GROUP BY ALL
