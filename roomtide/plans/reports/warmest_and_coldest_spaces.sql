WITH means AS (
    SELECT space_id, count(*) AS reading_count, avg(measurement) AS mean_value
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 7 DAYS
    GROUP BY ALL
)
SELECT municipality, side,
    row_number() OVER (
        PARTITION BY municipality, side ORDER BY direction * round(mean_value, 9), space_id
    )::INT AS place_no,
    space_id, reading_count, mean_value
FROM means JOIN (SELECT DISTINCT space_id, municipality FROM spaces) USING (space_id),
    (VALUES ('warmest', -1), ('coldest', 1)) sides(side, direction)
QUALIFY place_no <= 3
