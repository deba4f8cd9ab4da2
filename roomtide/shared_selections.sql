-- Named subqueries that the SQL twins share. A twin pays only for those it uses.
WITH
report_periods AS (SELECT unnest([1, 2, 7, 30, 365]) AS period_days),

slot_periods AS (SELECT unnest([30, 365]) AS period_days),

-- All readings, with the parts of their key (null if malformed) and their place in the day.
keyed AS (
    SELECT *,
        coalesce(isfinite(measurement), false) AS is_measured,
        CASE WHEN regexp_full_match(sensor_key, '[0-9]{1,18}-[0-9]')
            THEN try_cast(split_part(sensor_key, '-', 1) AS BIGINT) END AS sensor_id,
        CASE WHEN sensor_id IS NOT NULL THEN try_cast(right(sensor_key, 1) AS INT) END AS key_type,
        date_trunc('hour', ts) AS hour_start,
        (ceil((epoch_us(ts) - epoch_us(ts::DATE::TIMESTAMP)) / 900e6) - 1)::INT AS slot,
        abs(epoch_us(arrived_at) - epoch_us(ts)) <= 600000000 AS is_timely
    FROM readings
),

usable AS (
    FROM keyed WHERE sensor_type BETWEEN 0 AND 3 AND is_measured AND sensor_id IS NOT NULL
),

temperatures AS (
    SELECT *, printf('%.1f', measurement)::DOUBLE + 0 AS tenth
    FROM keyed WHERE key_type = 0 AND is_measured
),

plausible_temperatures AS (FROM temperatures WHERE measurement BETWEEN -30 AND 60),

newest_reading AS (SELECT max(ts) AS now FROM readings),

newest_temperature AS (SELECT max(ts) AS now FROM temperatures),

-- Each sensor's hourly means of plausible temperatures and humidities.
climate_hours AS (
    SELECT sensor_id, space_id, hour_start,
        avg(measurement) FILTER (key_type = 0) AS temperature,
        avg(measurement) FILTER (key_type = 1) AS humidity
    FROM keyed JOIN sensors USING (sensor_id)
    WHERE key_type = 0 AND measurement BETWEEN -30 AND 60
        OR key_type = 1 AND measurement BETWEEN 0 AND 100
    GROUP BY ALL
),

-- Both directions of every pair of sensors of one space that are at most 10 metres apart.
neighbours AS (
    SELECT a.space_id, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM sensors a JOIN sensors b ON a.space_id = b.space_id AND a.sensor_id <> b.sensor_id
    WHERE distance <= 10
),

-- Every text that should hold a record, split so that the record starts at the first token.
record_texts AS NOT MATERIALIZED (
    SELECT 'log' AS origin, line_no, trim(line, E' \t\n\r\f' || chr(11)) AS text,
        string_split(text, ' ') AS parts
    FROM raw_log
    UNION ALL BY NAME
    SELECT 'landed' AS origin, file_name, line_no, landed_at, line AS text,
        string_split(line, ' ')[2:] AS parts
    FROM landed_lines
    UNION ALL BY NAME
    SELECT 'message' AS origin, topic, sent_at, try(decode(payload)) AS text,
        string_split(text, ' ') AS parts
    FROM topic_messages WHERE topic IN ('0', '1', '2', '3')
),

-- Those texts with the record's fields, each null if it is not valid.
records AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN parts[1] NOT LIKE '0000%' AND regexp_full_match(parts[1] || ' ' || parts[2],
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{0,6}')
            THEN try_cast(parts[1] || ' ' || rpad(parts[2], 15, '0') AS TIMESTAMP) END AS ts,
        parts[3] AS sensor_key,
        CASE WHEN regexp_full_match(sensor_key, '[0-9]{1,18}-[0-9]')
            THEN try_cast(split_part(sensor_key, '-', 1) AS BIGINT) END AS sensor_id,
        CASE WHEN sensor_id IS NOT NULL THEN try_cast(right(sensor_key, 1) AS INT) END AS key_type,
        [CASE WHEN regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(part AS DOUBLE))
            THEN try_cast(part AS DOUBLE) END FOR part IN parts[4:5]] AS numbers,
        numbers[1] AS measurement,
        numbers[2] AS voltage,
        printf('%.1f', measurement)::DOUBLE + 0 AS tenth,
        (ceil((epoch_us(ts) - epoch_us(ts::DATE::TIMESTAMP)) / 900e6) - 1)::INT AS slot,
        ts IS NOT NULL AND measurement IS NOT NULL AND voltage IS NOT NULL AS is_record
    FROM record_texts
),

log_records AS (FROM records WHERE origin = 'log' AND len(parts) = 5),

message_records AS (FROM records WHERE origin = 'message'),

landed AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(text, ' ', 1), '[+-]?[0-9]{1,9}')
            THEN try_cast(split_part(text, ' ', 1) AS INT) END AS sensor_type,
        is_record AND sensor_type IS NOT NULL AS is_valid,
        is_valid AND len(parts) = 5 AS is_strictly_valid,
        time_bucket(INTERVAL 30 SECONDS, landed_at) AS batch_start
    FROM records WHERE origin = 'landed'
),

-- Location lines that claim a sensor id, whatever its range.
claims AS (
    SELECT file_name, line_no,
        string_split(trim(line, E' \t\n\r\f' || chr(11)), ' ') AS parts,
        try_cast(parts[1] AS BIGINT) AS sensor_id,
        [CASE WHEN regexp_full_match(part, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(part AS DOUBLE))
            THEN try_cast(part AS DOUBLE) END FOR part IN parts[2:3]] AS numbers,
        numbers[1] AS x,
        numbers[2] AS y
    FROM location_lines
    WHERE len(parts) = 3 AND regexp_full_match(parts[1], '[+-]?[0-9]{1,18}')
),

-- Every rounded temperature in every hour that ends at a 30-second mark, with the hour's totals.
sliding_counts AS (
    SELECT slide_end + to_seconds(30 * step) AS window_end, tenth,
        sum(in_slide)::BIGINT AS n,
        count(*) AS entries,
        sum(sum(in_slide)) OVER same_window::BIGINT AS total_count,
        count(*) OVER same_window AS distinct_values,
        max(max(last_ts)) OVER same_window AS ts
    FROM (
        SELECT time_bucket(INTERVAL 30 SECONDS, ts) + INTERVAL 30 SECONDS AS slide_end, tenth,
            count(*) AS in_slide, max(ts) AS last_ts
        FROM temperatures GROUP BY ALL
    ), range(120) steps(step)
    GROUP BY window_end, tenth
    WINDOW same_window AS (PARTITION BY window_end)
)
