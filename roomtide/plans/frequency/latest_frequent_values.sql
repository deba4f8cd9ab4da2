WITH entries AS (
    SELECT batch_start, tenth, count(*) AS n, max(ts) AS ts
    FROM landed WHERE is_strictly_valid AND key_type = 0 GROUP BY ALL
),
history AS (
    SELECT tenth, n / sum(n) OVER snapshot AS frequency, batch.ts
    FROM (SELECT batch_start, max(ts) AS ts FROM entries GROUP BY ALL) batch
    JOIN entries ON entries.batch_start <= batch.batch_start
        AND entries.batch_start > batch.batch_start - INTERVAL 1 HOUR
    WINDOW snapshot AS (PARTITION BY batch.batch_start)
    QUALIFY n * count(*) OVER snapshot > 5 * sum(n) OVER snapshot
)
SELECT tenth AS measurement, min(frequency) AS frequency, ts
FROM history
WHERE ts = (SELECT max(ts) FROM history)
GROUP BY ALL
