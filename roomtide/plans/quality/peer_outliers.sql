SELECT sensor_id, hour_start, space_id, avg(measurement) AS sensor_mean,
    median(avg(measurement)) OVER peers AS space_median, count(*) OVER peers AS sensor_count
FROM temperatures JOIN sensors USING (sensor_id)
GROUP BY sensor_id, hour_start, space_id
WINDOW peers AS (PARTITION BY space_id, hour_start)
QUALIFY sensor_count >= 3 AND abs(sensor_mean - space_median) > 2.000001
