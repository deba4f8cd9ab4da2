WITH located AS (FROM usable JOIN sensors USING (sensor_id)),
lit AS (
    SELECT light.space_id, light.ts::DATE AS reading_date,
        max(movement.measurement) AS most_movement
    FROM (FROM located WHERE sensor_type = 2 AND measurement >= 300) light
    LEFT JOIN (FROM located WHERE sensor_type = 3) movement
        ON movement.space_id = light.space_id
        AND movement.ts BETWEEN light.ts - INTERVAL 30 MINUTES AND light.ts
    GROUP BY light.reading_id, light.space_id, light.ts
)
SELECT space_id, reading_date, count(*) AS lit_count, count(most_movement) AS watched_count,
    count(*) FILTER (most_movement <= 0) AS vacant_count,
    vacant_count / nullif(watched_count, 0) AS vacant_share
FROM lit
GROUP BY space_id, reading_date
