WITH files AS (
    SELECT DISTINCT file_name, try_cast(regexp_extract(file_name, '[0-9]+') AS BIGINT) AS space_id
    FROM location_lines
    WHERE regexp_full_match(file_name, 'location_[0-9]{1,18}[.]txt')
),
claimed AS (
    FROM claims JOIN files USING (file_name)
    WHERE sensor_id BETWEEN 1 AND 100000
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY file_name, line_no) = 1
),
registered AS (
    SELECT sensor_id, space_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y
    FROM sensors
)
SELECT sensor_id,
    CASE WHEN c.space_id IS NULL
            THEN if(r.space_id IN (SELECT space_id FROM files), 'removed', 'unsurveyed')
        WHEN r.space_id IS NULL THEN 'added'
        WHEN r.space_id <> c.space_id THEN 'rehoused'
        WHEN r.x IS DISTINCT FROM c.x OR r.y IS DISTINCT FROM c.y THEN 'shifted'
        ELSE 'unchanged' END AS outcome,
    coalesce(c.space_id, r.space_id) AS space_id,
    if(c.space_id IS NULL, r.x, c.x) AS x, if(c.space_id IS NULL, r.y, c.y) AS y,
    r.space_id AS old_space_id
FROM claimed c FULL JOIN registered r USING (sensor_id)
