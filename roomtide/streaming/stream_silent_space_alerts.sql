SELECT space_id, arrived_at AS last_heard, arrived_at + INTERVAL 1 HOUR AS raised_at,
    lead(arrived_at) OVER (PARTITION BY space_id ORDER BY arrived_at) AS back_at
FROM (SELECT DISTINCT space_id, arrived_at FROM keyed JOIN sensors USING (sensor_id))
QUALIFY coalesce(back_at, (SELECT max(arrived_at) FROM readings)) > raised_at
