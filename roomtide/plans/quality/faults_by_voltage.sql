SELECT sensor_type, floor(voltage * 8) / 8 + 0 AS voltage_band, count(*) AS reading_count,
    count(*) FILTER (NOT is_measured) AS missing_count,
    count(*) FILTER (
        is_measured
        AND measurement NOT BETWEEN if(sensor_type = 0, -30, 0) AND if(sensor_type = 0, 60, 100)
    ) AS implausible_count,
    (missing_count + implausible_count) / reading_count AS fault_share
FROM keyed
WHERE sensor_type IN (0, 1) AND isfinite(voltage)
GROUP BY sensor_type, voltage_band
