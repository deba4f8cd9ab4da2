WITH points AS (
    SELECT sensor_id, ts, avg(measurement) AS value, lead(ts) OVER series AS next_ts,
        lead(avg(measurement)) OVER series AS next_value
    FROM temperatures
    GROUP BY sensor_id, ts
    WINDOW series AS (PARTITION BY sensor_id ORDER BY ts)
)
SELECT sensor_id, time_bucket(INTERVAL 15 MINUTES, ts) + to_minutes(15 * step) AS grid_ts,
    if(grid_ts = ts, value, value + (next_value - value)
        * (epoch_us(grid_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts))) AS temperature,
    grid_ts <> ts AS interpolated
FROM points, range(5) steps(step)
WHERE grid_ts = ts OR grid_ts > ts AND grid_ts < next_ts AND next_ts <= ts + INTERVAL 1 HOUR
