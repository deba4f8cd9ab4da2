SELECT reading_id, sensor_key, ts, arrived_at,
    max(ts) OVER (
        PARTITION BY sensor_key ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen
FROM readings
QUALIFY ts < newest_seen - INTERVAL 30 SECONDS
