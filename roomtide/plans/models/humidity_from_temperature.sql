WITH lines AS (
    SELECT space_id, count(*) AS training_count, regr_slope(humidity, temperature) AS slope,
        regr_intercept(humidity, temperature) AS intercept
    FROM climate_hours
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
    GROUP BY space_id
    HAVING count(*) >= 24 AND max(temperature) - min(temperature) > 1e-6
)
SELECT sensor_id, hour_start, space_id, temperature, training_count,
    least(greatest(intercept + slope * temperature, 0), 100) AS estimated_humidity
FROM climate_hours JOIN lines USING (space_id)
WHERE temperature IS NOT NULL AND humidity IS NULL
