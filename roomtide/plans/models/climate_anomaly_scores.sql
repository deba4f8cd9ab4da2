WITH points AS (
    SELECT *, hour_start > date_trunc('hour', now) - INTERVAL 24 HOURS AS is_recent
    FROM climate_hours, newest_reading
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL
),
normals AS (
    SELECT space_id, avg(temperature) AS mean_t, avg(humidity) AS mean_h,
        var_pop(temperature) + 0.01 AS var_t, var_pop(humidity) + 0.01 AS var_h,
        covar_pop(temperature, humidity) AS cov
    FROM points
    WHERE NOT is_recent
    GROUP BY space_id
    HAVING count(*) >= 24
)
SELECT sensor_id, hour_start, space_id, temperature, humidity,
    (var_h * (temperature - mean_t) ^ 2 - 2 * cov * (temperature - mean_t) * (humidity - mean_h)
        + var_t * (humidity - mean_h) ^ 2) / (var_t * var_h - cov ^ 2) AS score,
    score > 13.8 AS is_anomaly
FROM points JOIN normals USING (space_id)
WHERE is_recent
