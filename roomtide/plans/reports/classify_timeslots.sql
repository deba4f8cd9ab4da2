SELECT period_days, privacy, place_level,
    CASE place_level WHEN 'space' THEN space_id WHEN 'municipality' THEN municipality ELSE 0 END
        AS place_id,
    slot, avg(measurement) AS mean_value,
    if(19.5 - avg(measurement) > 1e-9, 'nighttime', 'daytime') AS label
FROM temperatures JOIN sensors USING (sensor_id) JOIN spaces USING (space_id),
    newest_temperature, slot_periods, unnest(['space', 'municipality', 'city']) levels(place_level)
WHERE privacy IN ('private', 'public') AND ts > now - to_days(period_days)
GROUP BY ALL
