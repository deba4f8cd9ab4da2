WITH counted AS (
    SELECT sensor_type, 'space' AS place_level, space_id AS place_id, measurement
    FROM usable JOIN sensors USING (sensor_id)
    UNION ALL
    SELECT sensor_type, 'city', 0, measurement
    FROM keyed WHERE sensor_type BETWEEN 0 AND 3 AND is_measured
)
SELECT sensor_type, place_level, place_id, n AS reading_count,
    ascending[(5 * n + 99) // 100] AS p05,
    ascending[(25 * n + 99) // 100] AS p25,
    ascending[(50 * n + 99) // 100] AS p50,
    ascending[(75 * n + 99) // 100] AS p75,
    ascending[(95 * n + 99) // 100] AS p95
FROM (
    SELECT sensor_type, place_level, place_id, count(*) AS n,
        list(measurement ORDER BY measurement) AS ascending
    FROM counted GROUP BY ALL
)
