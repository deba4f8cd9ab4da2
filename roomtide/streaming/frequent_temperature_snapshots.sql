WITH entries AS (
    SELECT batch_start, tenth, count(*) AS n, max(ts) AS ts
    FROM landed WHERE is_valid AND key_type = 0 GROUP BY ALL
)
SELECT batch.batch_start, entries.batch_start AS entry_batch_start, tenth AS measurement,
    n / sum(n) OVER snapshot AS frequency, batch.ts,
    rank() OVER (PARTITION BY batch.batch_start ORDER BY n DESC)::INT AS frequency_rank
FROM (SELECT batch_start, max(ts) AS ts FROM entries GROUP BY ALL) batch
JOIN entries ON entries.batch_start <= batch.batch_start
    AND entries.batch_start > batch.batch_start - INTERVAL 1 HOUR
WINDOW snapshot AS (PARTITION BY batch.batch_start)
QUALIFY n * count(*) OVER snapshot > 2 * sum(n) OVER snapshot
