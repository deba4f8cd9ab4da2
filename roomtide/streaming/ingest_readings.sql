SELECT sensor_type, ts, sensor_key, measurement, voltage FROM landed WHERE is_valid
