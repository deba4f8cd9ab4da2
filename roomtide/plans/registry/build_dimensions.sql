WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS space_id,
        ('0x' || md5('0/municipality/' || file_name)[:12])::BIGINT % 19 AS municipality_draw,
        ('0x' || md5('0/privacy/' || file_name)[:12])::BIGINT % 2 AS privacy_draw
    FROM (SELECT DISTINCT file_name FROM location_lines)
)
SELECT sensor_id, space_id, file_name, x, y,
    [1000, 1030, 1040, 1050, 1060, 1070, 1080, 1081, 1082, 1083,
     1090, 1140, 1150, 1160, 1170, 1180, 1190, 1200, 1210][municipality_draw + 1] AS municipality,
    ['private', 'public'][privacy_draw + 1] AS privacy
FROM claims JOIN files USING (file_name)
WHERE sensor_id BETWEEN 1 AND 100000
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY file_name, line_no) = 1
