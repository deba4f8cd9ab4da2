SELECT sensor_id, count(*) AS claim_count, count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file, count(*) > 1 AS is_repeated,
    sensor_id NOT BETWEEN 1 AND 100000 AS out_of_range
FROM claims
GROUP BY sensor_id
HAVING is_repeated OR out_of_range
