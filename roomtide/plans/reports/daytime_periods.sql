WITH daytime AS (
    SELECT space_id, slot, count(*) AS n, sum(measurement) AS value_sum,
        slot - row_number() OVER (PARTITION BY space_id ORDER BY slot) AS stretch
    FROM temperatures JOIN sensors USING (sensor_id), newest_temperature
    WHERE ts > now - INTERVAL 30 DAYS AND slot >= 0
    GROUP BY space_id, slot
    HAVING 19.5 - avg(measurement) <= 1e-9
)
SELECT space_id, min(slot) AS first_slot, max(slot) AS last_slot, sum(n)::BIGINT AS reading_count,
    sum(value_sum) / sum(n) AS mean_value
FROM daytime
GROUP BY space_id, stretch
