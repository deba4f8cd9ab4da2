SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY ts, sensor_key, reading_id)::INT AS seq_no,
    reading_id, ts, sensor_key, CASE WHEN isfinite(measurement) THEN measurement END AS measurement
FROM (
    (SELECT 'earliest' AS side, * FROM readings ORDER BY ts, sensor_key, reading_id LIMIT 100)
    UNION ALL
    (SELECT 'latest', * FROM readings ORDER BY ts DESC, sensor_key DESC, reading_id DESC LIMIT 100)
)
