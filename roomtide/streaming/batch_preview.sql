SELECT batch_start,
    row_number() OVER (PARTITION BY batch_start ORDER BY landed_at, file_name, line_no, text)::INT
        AS seq_no,
    sensor_type, ts, sensor_key, measurement, voltage
FROM landed
WHERE is_valid
QUALIFY seq_no <= 10
