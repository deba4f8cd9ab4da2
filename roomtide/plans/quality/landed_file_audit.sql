SELECT file_name, count(*) AS row_count, count(*) - count(DISTINCT line_no) AS repeat_count,
    count(valid_ts) AS valid_count, count(*) FILTER (is_strictly_valid) AS strict_count,
    count(*) FILTER (valid_ts < newest_before) AS out_of_order_count,
    min(valid_ts) AS first_ts, max(valid_ts) AS last_ts
FROM (
    SELECT *, CASE WHEN is_valid THEN ts END AS valid_ts,
        max(valid_ts) OVER (
            PARTITION BY file_name ORDER BY line_no
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM landed
)
GROUP BY file_name
