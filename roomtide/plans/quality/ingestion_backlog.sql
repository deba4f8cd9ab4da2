WITH in_transit AS (
    SELECT stage, key_type, sensor_key, ts, count(*) AS copies
    FROM (
        SELECT 'log' AS stage, key_type, sensor_key, ts FROM log_records WHERE is_record
        UNION ALL
        SELECT 'topics', key_type, sensor_key, ts FROM message_records WHERE is_record
        UNION ALL
        SELECT 'landed', key_type, sensor_key, ts FROM landed WHERE is_valid
    )
    GROUP BY ALL
)
SELECT stage, key_type, sum(copies)::BIGINT AS record_count,
    sum(copies - 1)::BIGINT AS repeat_count, count(is_stored) AS stored_count,
    count(*) FILTER (is_stored IS NULL) AS waiting_count,
    min(ts) FILTER (is_stored IS NULL) AS oldest_waiting,
    max(ts) FILTER (is_stored IS NULL) AS newest_waiting
FROM in_transit
LEFT JOIN (SELECT DISTINCT sensor_key, ts, true AS is_stored FROM readings) USING (sensor_key, ts)
GROUP BY ALL
