SELECT municipality, hour_start, tenth AS measurement, count(*) AS reading_count,
    sum(count(*)) OVER same_hour::BIGINT AS total_count,
    count(*) OVER same_hour AS distinct_values,
    reading_count / total_count AS frequency
FROM temperatures JOIN sensors USING (sensor_id) JOIN spaces USING (space_id)
GROUP BY municipality, hour_start, tenth
WINDOW same_hour AS (PARTITION BY municipality, hour_start)
QUALIFY reading_count * distinct_values > 2 * total_count
