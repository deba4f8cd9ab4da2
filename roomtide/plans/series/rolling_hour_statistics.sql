SELECT reading_id, sensor_key, ts, count(*) OVER last_hour AS hour_count,
    min(measurement) OVER last_hour AS hour_min, max(measurement) OVER last_hour AS hour_max,
    avg(measurement) OVER last_hour AS hour_mean
FROM keyed
WHERE is_measured
WINDOW last_hour AS (
    PARTITION BY sensor_key ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
