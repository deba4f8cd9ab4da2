WITH RECURSIVE links AS MATERIALIZED (FROM neighbours),
filled USING KEY (sensor_id) AS (
    SELECT sensor_id, space_id, 0 AS hops, avg(measurement) AS temperature
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 24 HOURS
    GROUP BY sensor_id, space_id
    UNION ALL
    SELECT sensor_b, links.space_id, min(hops) + 1, avg(temperature)
    FROM filled JOIN links ON sensor_a = sensor_id
    WHERE sensor_b NOT IN (SELECT sensor_id FROM recurring.filled)
    GROUP BY sensor_b, links.space_id
)
FROM filled
