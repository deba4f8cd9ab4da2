SELECT key_type::VARCHAR AS topic, (sensor_id % 8)::INT AS partition_no,
    row_number() OVER (PARTITION BY key_type, sensor_id % 8 ORDER BY ts, reading_id) - 1
        AS msg_offset,
    ts, sensor_key, measurement, voltage
FROM keyed
WHERE key_type <= 3 AND is_measured AND isfinite(voltage) AND year(ts) BETWEEN 1 AND 9999
