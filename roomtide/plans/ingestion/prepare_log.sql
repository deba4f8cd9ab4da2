SELECT rank() OVER (ORDER BY ts) AS time_rank, ts, text AS line
FROM log_records
WHERE parts[4] <> '' AND ts IS NOT NULL
