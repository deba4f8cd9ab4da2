"""Schemas of the stored tables, declared once here and never inferred."""

# Partition column of the readings tables that jobs write, holding the date of ``ts``.
DATE_FOLDER = "ts_date"

READINGS = (
    "reading_id BIGINT, sensor_type INT, ts TIMESTAMP, sensor_key STRING, "
    "measurement DOUBLE, voltage DOUBLE, arrived_at TIMESTAMP"
)
TIMESLOTS = "sensor_type INT, ts TIMESTAMP, slot INT, sensor_key STRING, measurement DOUBLE, voltage DOUBLE"
RAW_LOG = "line_no BIGINT, line STRING"
TOPIC_MESSAGES = "msg_offset BIGINT, topic STRING, sent_at TIMESTAMP, payload BINARY"
LANDED_LINES = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, line STRING"
LOCATION_LINES = "file_name STRING, line_no BIGINT, line STRING"
SENSORS = "sensor_id BIGINT, space_id BIGINT, x DOUBLE, y DOUBLE"
SPACES = "space_id BIGINT, municipality INT, privacy STRING"
HEALTH_CHECKS = (
    "check_id BIGINT, sensor_id BIGINT, checked_at TIMESTAMP, "
    "load_voltage DOUBLE, retries INT, test_error DOUBLE"
)
MAINTENANCE_LOG = (
    "entry_id BIGINT, sensor_id BIGINT, happened_at TIMESTAMP, kind STRING"
)
SNAPSHOTS = "measurement DOUBLE, frequency DOUBLE, ts TIMESTAMP"
LOCATION_LISTING = "space_id BIGINT, sensor_id BIGINT, x DOUBLE, y DOUBLE, municipality INT, privacy STRING"
