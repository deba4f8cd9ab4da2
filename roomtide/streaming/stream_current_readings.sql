SELECT sensor_id, sensor_type, space_id, reading_id, ts, measurement,
    CASE WHEN isfinite(voltage) THEN voltage END AS voltage,
    count(*) OVER (PARTITION BY sensor_id, sensor_type) AS reading_count
FROM usable LEFT JOIN sensors USING (sensor_id)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, sensor_type ORDER BY ts DESC, arrived_at DESC, reading_id DESC
) = 1
