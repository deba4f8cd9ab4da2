WITH detections AS (
    SELECT space_id, sensor_id, ts,
        ts > lag(ts) OVER (PARTITION BY space_id ORDER BY ts) + INTERVAL 30 MINUTES AS after_pause
    FROM usable JOIN sensors USING (sensor_id)
    WHERE is_timely AND sensor_type = 3 AND measurement > 0
)
SELECT space_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS detection_count,
    count(DISTINCT sensor_id) AS sensor_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY space_id ORDER BY ts) AS pauses
    FROM detections
)
GROUP BY space_id, pauses
