WITH entries AS (
    SELECT time_bucket(INTERVAL 30 SECONDS, ts) AS burst_start, tenth, count(*) AS n
    FROM temperatures GROUP BY ALL
),
snapshots AS (
    SELECT burst_start, tenth, n, n / sum(n) OVER snapshot AS frequency
    FROM (SELECT DISTINCT burst_start AS last_slide FROM entries)
    JOIN entries ON burst_start <= last_slide AND burst_start > last_slide - INTERVAL 1 HOUR
    WINDOW snapshot AS (PARTITION BY last_slide)
    QUALIFY n * count(*) OVER snapshot > 5 * sum(n) OVER snapshot
)
SELECT burst_start, tenth AS measurement, n AS reading_count, count(*) AS snapshot_count,
    max(frequency) AS peak_frequency
FROM snapshots
GROUP BY ALL
