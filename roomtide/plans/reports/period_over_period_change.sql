SELECT *, current_mean - previous_mean AS mean_change
FROM (
    SELECT municipality, sensor_type, period_days,
        count(*) FILTER (ts > now - to_days(period_days)) AS current_count,
        count(*) FILTER (ts <= now - to_days(period_days)) AS previous_count,
        avg(measurement) FILTER (ts > now - to_days(period_days)) AS current_mean,
        avg(measurement) FILTER (ts <= now - to_days(period_days)) AS previous_mean
    FROM usable JOIN sensors USING (sensor_id) JOIN spaces USING (space_id),
        newest_reading, report_periods
    WHERE ts > now - to_days(2 * period_days)
    GROUP BY ALL
)
