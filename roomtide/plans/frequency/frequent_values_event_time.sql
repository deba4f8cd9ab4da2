SELECT window_end, tenth AS measurement, n AS reading_count, n / total_count AS frequency, ts,
    rank() OVER (PARTITION BY window_end ORDER BY n DESC)::INT AS frequency_rank
FROM sliding_counts
WHERE ts >= window_end - INTERVAL 30 SECONDS
QUALIFY n * distinct_values > 5 * total_count
