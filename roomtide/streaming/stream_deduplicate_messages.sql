SELECT topic, msg_offset, sent_at, octet_length(payload)::INT AS payload_bytes
FROM topic_messages
WHERE topic IN ('0', '1', '2', '3') AND payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY sent_at, msg_offset) = 1
