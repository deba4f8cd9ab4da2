SELECT sensor_id, count(*) AS reading_count,
    if(abs(regr_slope(voltage, day)) < 1e-9, 0, regr_slope(voltage, day)) AS volts_per_day,
    regr_intercept(voltage, day) AS voltage_now,
    CASE WHEN voltage_now <= 2.1 THEN 0
        WHEN volts_per_day < 0 THEN (2.1 - voltage_now) / volts_per_day END AS days_left
FROM (SELECT *, (epoch_us(ts) - epoch_us(now)) / 86400e6 AS day FROM keyed, newest_reading)
WHERE isfinite(voltage) AND sensor_id IS NOT NULL
GROUP BY sensor_id
HAVING max(ts) >= min(ts) + INTERVAL 24 HOURS
