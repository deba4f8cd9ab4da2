SELECT key_type::VARCHAR AS topic,
    row_number() OVER (PARTITION BY key_type ORDER BY ts, text) - 1 AS msg_offset, text AS payload
FROM log_records
WHERE parts[4] <> '' AND ts IS NOT NULL AND key_type IS NOT NULL
