SELECT sensor_key, sensor_type, problem, count(*) AS reading_count, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (
    SELECT sensor_key, sensor_type, ts,
        unnest([
            CASE WHEN sensor_type NOT BETWEEN 0 AND 3 THEN 'unknown_type' END,
            CASE WHEN sensor_id IS NULL THEN 'malformed_key' END,
            CASE WHEN key_type <> sensor_type THEN 'type_mismatch' END,
            CASE WHEN sensor_id IS NOT NULL AND space_id IS NULL THEN 'unlisted_sensor' END,
            CASE WHEN space_id IS NOT NULL AND listings IS NULL THEN 'unlisted_space' END,
            CASE WHEN listings > 1 THEN 'repeated_space' END
        ]) AS problem
    FROM keyed
    LEFT JOIN sensors USING (sensor_id)
    LEFT JOIN (SELECT space_id, count(*) AS listings FROM spaces GROUP BY ALL) USING (space_id)
)
WHERE problem IS NOT NULL
GROUP BY ALL
