SELECT sensor_type, ts, slot, sensor_key, measurement, voltage
FROM landed
WHERE is_valid AND key_type = 0
