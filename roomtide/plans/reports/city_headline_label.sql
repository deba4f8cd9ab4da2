SELECT period_days, privacy, slot, avg(measurement) AS mean_value,
    if(19.5 - avg(measurement) > 1e-9, 'nighttime', 'daytime') AS label
FROM temperatures JOIN sensors USING (sensor_id) JOIN spaces USING (space_id),
    newest_temperature, slot_periods
WHERE privacy IN ('private', 'public') AND ts > now - to_days(period_days)
GROUP BY period_days, privacy, slot
QUALIFY slot = max(slot) OVER (PARTITION BY period_days, privacy)
