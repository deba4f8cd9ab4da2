WITH listed AS (
    SELECT space_id, bool_and(privacy = 'public') AS is_public, min(municipality) AS municipality
    FROM spaces GROUP BY ALL
),
means AS (
    SELECT sensor_type, hour_start, listed.*, avg(measurement) AS space_mean
    FROM usable JOIN sensors USING (sensor_id) JOIN listed USING (space_id)
    GROUP BY ALL
),
placed AS (
    SELECT *, CASE
        WHEN is_public THEN 'space'
        WHEN count(*) OVER (PARTITION BY sensor_type, hour_start, is_public, municipality) >= 3
            THEN 'municipality'
        ELSE 'rest_of_city' END AS place_level
    FROM means
)
SELECT sensor_type, hour_start, place_level,
    CASE place_level WHEN 'space' THEN space_id WHEN 'municipality' THEN municipality ELSE 0 END
        AS place_id,
    count(*) AS space_count, avg(space_mean) AS mean_value
FROM placed
GROUP BY ALL
HAVING place_level = 'space' OR space_count >= 3
