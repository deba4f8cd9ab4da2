SELECT sensor_key, ts, reading_id, sensor_type, measurement,
    CASE WHEN isfinite(voltage) THEN voltage END AS voltage,
    count(*) OVER (PARTITION BY sensor_key, ts) AS copy_count
FROM keyed
WHERE is_measured
QUALIFY row_number() OVER (
    PARTITION BY sensor_key, ts ORDER BY arrived_at DESC, reading_id DESC
) = 1
