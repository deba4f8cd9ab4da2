WITH points AS (
    SELECT space_id, ts, avg(measurement) AS value,
        least(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts), ts + INTERVAL 1 HOUR)
            AS held_until
    FROM temperatures JOIN sensors USING (sensor_id)
    GROUP BY space_id, sensor_id, ts
),
pieces AS (
    SELECT space_id, value, ts::DATE + step::INT AS reading_date,
        epoch_us(least(held_until, (reading_date + 1)::TIMESTAMP))
            - epoch_us(greatest(ts, reading_date::TIMESTAMP)) AS held
    FROM points, range(2) steps(step)
)
SELECT space_id, reading_date, sum(held) / 1e6 AS covered_seconds,
    sum(value * held) / sum(held) AS weighted_mean
FROM pieces
WHERE held > 0
GROUP BY ALL
