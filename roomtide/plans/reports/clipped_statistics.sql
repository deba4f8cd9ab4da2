WITH RECURSIVE remaining AS (
    SELECT space_id, sensor_type, 0 AS rounds, count(*) AS total_count, list(measurement) AS kept
    FROM usable JOIN sensors USING (sensor_id)
    WHERE sensor_type <= 1
    GROUP BY space_id, sensor_type
    UNION ALL
    SELECT space_id, sensor_type, rounds + 1, total_count, near
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= 3 * deviation + 1e-9] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM remaining)
    )
    WHERE len(near) < len(kept)
)
SELECT space_id, sensor_type, rounds, len(kept) AS kept_count,
    total_count - len(kept) AS discarded_count,
    list_min(kept) AS min_value, list_max(kept) AS max_value, list_avg(kept) AS mean_value
FROM remaining
QUALIFY rounds = max(rounds) OVER (PARTITION BY space_id, sensor_type)
