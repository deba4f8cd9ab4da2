SELECT topic, topic || ' ' || array_to_string(parts[:5], ' ') AS line
FROM message_records
WHERE len(parts) >= 5 AND NOT regexp_matches(text, '[\r\n]')
