SELECT *,
    if(19.5 - recent_mean > 1e-9, 'nighttime', 'daytime') AS recent_label,
    if(19.5 - earlier_mean > 1e-9, 'nighttime', 'daytime') AS earlier_label
FROM (
    SELECT space_id, slot,
        avg(measurement) FILTER (ts > now - INTERVAL 30 DAYS) AS recent_mean,
        avg(measurement) FILTER (ts <= now - INTERVAL 30 DAYS) AS earlier_mean
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 365 DAYS
    GROUP BY ALL
)
WHERE recent_mean IS NOT NULL AND earlier_mean IS NOT NULL AND recent_label <> earlier_label
