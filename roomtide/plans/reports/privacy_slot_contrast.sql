SELECT *,
    CASE WHEN abs(private_mean - public_mean) <= 1e-9 THEN 'neither'
        WHEN private_mean > public_mean THEN 'private'
        WHEN private_mean < public_mean THEN 'public' END AS warmer
FROM (
    SELECT municipality, isodow(ts) >= 6 AS is_weekend, slot,
        count(*) FILTER (privacy = 'private') AS private_count,
        count(*) FILTER (privacy = 'public') AS public_count,
        avg(measurement) FILTER (privacy = 'private') AS private_mean,
        avg(measurement) FILTER (privacy = 'public') AS public_mean
    FROM temperatures JOIN sensors USING (sensor_id) JOIN spaces USING (space_id)
    WHERE privacy IN ('private', 'public')
    GROUP BY ALL
)
