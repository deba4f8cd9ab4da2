WITH entries AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, sent_at) AS sent_in, tenth, count(*) AS n, max(ts) AS ts
    FROM message_records
    WHERE is_record AND key_type = 0 AND NOT regexp_matches(text, '[\r\n]')
    GROUP BY ALL
),
history AS (
    SELECT batch.sent_in, tenth, n / sum(n) OVER snapshot AS frequency, batch.ts
    FROM (SELECT sent_in, max(ts) AS ts FROM entries GROUP BY ALL) batch
    JOIN entries
        ON entries.sent_in <= batch.sent_in AND entries.sent_in > batch.sent_in - INTERVAL 1 HOUR
    WINDOW snapshot AS (PARTITION BY batch.sent_in)
    QUALIFY n * count(*) OVER snapshot > 5 * sum(n) OVER snapshot
),
views AS (
    SELECT batch_start, max(ts) AS ts
    FROM (
        SELECT DISTINCT time_bucket(INTERVAL 30 SECONDS, sent_at) AS batch_start
        FROM topic_messages WHERE topic IN ('0', '1', '2', '3')
    )
    JOIN (SELECT DISTINCT sent_in, ts FROM history) ON sent_in <= batch_start
    GROUP BY ALL
)
SELECT batch_start, tenth AS measurement, min(frequency) AS frequency, ts
FROM views JOIN history USING (ts)
WHERE sent_in <= batch_start
GROUP BY ALL
