SELECT * EXCLUDE (ascending),
    ascending[(50 * reading_count + 99) // 100] AS median_delay_us,
    ascending[(99 * reading_count + 99) // 100] AS p99_delay_us,
    ascending[reading_count] AS max_delay_us
FROM (
    SELECT arrived_at::DATE AS arrival_date, sensor_type, count(*) AS reading_count,
        count(*) FILTER (delay < 0) AS early_count,
        count(*) FILTER (delay > 30000000) AS over_batch_count,
        count(*) FILTER (delay > 3600000000) AS over_hour_count,
        list(delay ORDER BY delay) AS ascending
    FROM (SELECT *, epoch_us(arrived_at) - epoch_us(ts) AS delay FROM readings)
    GROUP BY ALL
)
