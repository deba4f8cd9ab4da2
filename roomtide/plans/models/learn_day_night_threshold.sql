WITH curves AS (
    SELECT space_id, list(mean ORDER BY mean) AS means
    FROM (
        SELECT space_id, slot, avg(measurement) AS mean
        FROM plausible_temperatures JOIN sensors USING (sensor_id) GROUP BY ALL
    )
    GROUP BY space_id
    HAVING max(mean) - min(mean) > 1e-9
),
best AS (
    SELECT space_id, means[:cut] AS nights, means[cut + 1:] AS days,
        len(nights) * list_var_pop(nights) + len(days) * list_var_pop(days) AS cost
    FROM curves, unnest(range(1, len(means))) cuts(cut)
    QUALIFY cost <= min(cost) OVER (PARTITION BY space_id) + 1e-9
)
SELECT space_id, (len(nights) + len(days))::INT AS slot_count, list_avg(nights) AS night_level,
    list_avg(days) AS day_level, (night_level + day_level) / 2 AS threshold
FROM best
QUALIFY row_number() OVER (PARTITION BY space_id ORDER BY len(nights)) = 1
