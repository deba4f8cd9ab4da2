WITH curves AS (
    SELECT space_id, slot, avg(measurement) AS mean_value
    FROM plausible_temperatures JOIN sensors USING (sensor_id) GROUP BY ALL
),
best AS (
    SELECT space_id, cut, means[:cut] AS nights, means[cut + 1:] AS days,
        len(nights) * list_var_pop(nights) + len(days) * list_var_pop(days) AS cost
    FROM (SELECT space_id, list(mean_value ORDER BY mean_value) AS means FROM curves GROUP BY ALL),
        unnest(range(1, len(means))) cuts(cut)
    WHERE means[-1] - means[1] > 1e-9
    QUALIFY cost <= min(cost) OVER (PARTITION BY space_id) + 1e-9
),
learned AS (
    SELECT space_id, arg_min((list_avg(nights) + list_avg(days)) / 2, cut) AS own_threshold
    FROM best GROUP BY space_id
)
SELECT space_id, slot, mean_value, coalesce(own_threshold, 19.5) AS threshold,
    if(threshold - mean_value > 1e-9, 'nighttime', 'daytime') AS label,
    if(19.5 - mean_value > 1e-9, 'nighttime', 'daytime') AS fixed_label
FROM curves LEFT JOIN learned USING (space_id)
