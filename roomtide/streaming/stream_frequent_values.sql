WITH timely AS (
    SELECT ts, tenth, time_bucket(INTERVAL 30 SECONDS, ts) + INTERVAL 30 SECONDS AS slide_end
    FROM message_records
    WHERE is_record AND key_type = 0 AND abs(epoch_us(sent_at) - epoch_us(ts)) <= 600000000
),
counts AS (
    SELECT window_end, tenth AS measurement, count(*) AS reading_count, max(ts) AS last_ts
    FROM (SELECT DISTINCT slide_end AS window_end FROM timely)
    JOIN timely ON ts < window_end AND ts >= window_end - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT window_end, measurement, reading_count,
    reading_count / sum(reading_count) OVER same_window AS frequency,
    max(last_ts) OVER same_window AS ts
FROM counts
WINDOW same_window AS (PARTITION BY window_end)
QUALIFY reading_count * count(*) OVER same_window > 5 * sum(reading_count) OVER same_window
