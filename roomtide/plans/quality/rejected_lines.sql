SELECT parse_mode, file_name, line_no, text AS line,
    CASE WHEN len(parts) < 5 OR parse_mode = 'strict' AND len(parts) > 5 THEN 'token_count'
        WHEN sensor_type IS NULL THEN 'bad_type'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN measurement IS NULL THEN 'bad_measurement'
        WHEN voltage IS NULL THEN 'bad_voltage' END AS reason
FROM landed, unnest(['strict', 'lenient']) modes(parse_mode)
WHERE reason IS NOT NULL
