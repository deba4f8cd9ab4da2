WITH recent AS (
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature, slot_periods
    WHERE ts > now - to_days(period_days)
),
classed AS (FROM spaces WHERE privacy IN ('private', 'public')),
cells AS (
    SELECT period_days, privacy, place_level,
        if(place_level = 'space', space_id, municipality) AS place_id, slot,
        if(19.5 - avg(measurement) > 1e-9, 'nighttime', 'daytime') AS label
    FROM recent JOIN classed USING (space_id), unnest(['space', 'municipality']) levels(place_level)
    GROUP BY ALL
),
places AS (
    SELECT period_days, privacy, 'space' AS place_level, space_id AS place_id
    FROM recent, (SELECT DISTINCT privacy FROM classed)
    UNION
    SELECT period_days, privacy, place_level, place_id FROM cells
)
SELECT period_days, privacy, place_level, place_id, slot, label
FROM (FROM places, (SELECT DISTINCT slot FROM temperatures))
LEFT JOIN cells USING (period_days, privacy, place_level, place_id, slot)
