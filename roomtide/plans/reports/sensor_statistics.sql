WITH recent AS (
    FROM keyed, newest_reading, report_periods
    WHERE sensor_type BETWEEN 0 AND 3 AND is_measured AND ts > now - to_days(period_days)
),
counted AS (
    SELECT sensor_type, period_days, 'space' AS place_level, space_id AS place_id, measurement
    FROM recent JOIN sensors USING (sensor_id)
    UNION ALL
    SELECT sensor_type, period_days, 'municipality', municipality, measurement
    FROM recent JOIN sensors USING (sensor_id) JOIN spaces USING (space_id)
    UNION ALL
    SELECT sensor_type, period_days, 'city', 0, measurement FROM recent
)
SELECT sensor_type, period_days, place_level, place_id,
    ['Temperature', 'Humidity', 'Light', 'Movement'][sensor_type + 1] AS type_name,
    count(*) AS reading_count, max(measurement) AS max_value, min(measurement) AS min_value,
    avg(measurement) AS mean_value
FROM counted
GROUP BY ALL
