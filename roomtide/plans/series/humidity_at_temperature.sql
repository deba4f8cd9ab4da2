SELECT t.reading_id, t.sensor_id, t.ts, t.measurement AS temperature, h.measurement AS humidity,
    h.ts AS humidity_ts
FROM temperatures t
LEFT JOIN (FROM keyed WHERE key_type = 1 AND is_measured) h
    ON h.sensor_id = t.sensor_id AND h.ts BETWEEN t.ts - INTERVAL 30 MINUTES AND t.ts
QUALIFY row_number() OVER (PARTITION BY t.reading_id ORDER BY h.ts DESC, h.reading_id DESC) = 1
