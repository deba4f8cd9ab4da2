WITH pauses AS (
    SELECT sensor_key, lag(ts) OVER (PARTITION BY sensor_key ORDER BY ts) AS gap_start,
        ts AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM (SELECT DISTINCT sensor_key, ts FROM readings)
    QUALIFY gap_start IS NOT NULL
),
usual AS (
    SELECT sensor_key, list(gap_us ORDER BY gap_us)[(count(*) + 1) // 2] AS usual_us
    FROM pauses GROUP BY sensor_key
)
FROM pauses JOIN usual USING (sensor_key)
WHERE gap_us > 5 * usual_us
