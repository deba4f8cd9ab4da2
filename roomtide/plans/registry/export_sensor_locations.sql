SELECT space_id, sensor_id, CASE WHEN isfinite(x) THEN x END AS x,
    CASE WHEN isfinite(y) THEN y END AS y, municipality, privacy
FROM sensors JOIN spaces USING (space_id)
