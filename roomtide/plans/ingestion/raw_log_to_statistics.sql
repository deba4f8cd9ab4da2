WITH stored AS (SELECT *, max(ts) OVER () AS now FROM log_records WHERE is_record AND key_type <= 3)
SELECT key_type AS sensor_type, period_days, municipality, count(*) AS reading_count,
    max(tenth) AS max_value, min(tenth) AS min_value, avg(tenth) AS mean_value
FROM stored JOIN sensors USING (sensor_id) JOIN spaces USING (space_id), report_periods
WHERE ts > now - to_days(period_days)
GROUP BY ALL
