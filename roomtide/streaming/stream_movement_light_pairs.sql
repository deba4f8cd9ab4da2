SELECT movement.reading_id AS movement_id, lit.reading_id AS light_id, movement.sensor_id,
    movement.ts AS movement_ts, lit.ts AS light_ts, lit.measurement AS light
FROM (FROM usable WHERE is_timely AND sensor_type = 3 AND measurement > 0) movement
LEFT JOIN (FROM usable WHERE is_timely AND sensor_type = 2) lit
    ON lit.sensor_id = movement.sensor_id
    AND lit.ts BETWEEN movement.ts - INTERVAL 30 SECONDS AND movement.ts + INTERVAL 30 SECONDS
