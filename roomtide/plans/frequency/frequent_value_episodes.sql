SELECT tenth AS measurement, min(window_end) AS first_window_end,
    max(window_end) AS last_window_end, count(*) AS window_count,
    max(n / total_count) AS peak_frequency
FROM (
    SELECT *,
        window_end - to_seconds(30 * row_number() OVER (PARTITION BY tenth ORDER BY window_end))
            AS episode
    FROM sliding_counts
    WHERE n * distinct_values > 5 * total_count
)
GROUP BY tenth, episode
