WITH
-- include written_fields
SELECT seq, point_time, measurement, tags['host'] AS host, field_name, double_value, int_value, string_value, bool_value
FROM written_fields
WHERE db = 'bus' AND rp = 'autogen'
