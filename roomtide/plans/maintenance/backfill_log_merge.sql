WITH archived AS (
    FROM log_records
    WHERE is_record AND key_type <= 3
    QUALIFY line_no = max(line_no) OVER (PARTITION BY sensor_key, ts)
),
matched AS (
    SELECT reading_id, ts, sensor_key,
        coalesce(stored.sensor_type, archived.key_type) AS sensor_type,
        CASE WHEN reading_id IS NULL THEN 'inserted'
            WHEN line_no IS NOT NULL AND NOT is_measured THEN 'repaired'
            ELSE 'kept' END AS outcome,
        if(outcome = 'kept', stored.measurement, archived.measurement) AS measurement,
        if(outcome = 'kept', stored.voltage, archived.voltage) AS voltage
    FROM keyed AS stored FULL JOIN archived USING (sensor_key, ts)
)
SELECT reading_id, sensor_type, ts, sensor_key,
    if(isfinite(measurement), measurement, NULL) AS measurement,
    if(isfinite(voltage), voltage, NULL) AS voltage, outcome
FROM matched
