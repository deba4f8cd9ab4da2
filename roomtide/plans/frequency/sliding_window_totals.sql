WITH slides AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, ts) + INTERVAL 30 SECONDS AS window_end,
        count(*) AS slide_count, max(ts) AS last_ts
    FROM temperatures GROUP BY ALL
)
SELECT window_end, total_count AS reading_count, distinct_values,
    sum(entries)::BIGINT AS entry_count, slide_count, last_ts
FROM slides JOIN sliding_counts USING (window_end)
GROUP BY ALL
