WITH
-- include judged_messages
SELECT
    seq, received_at AS point_time, 'bus' AS db, 'autogen' AS rp, topic AS measurement, field_name,
    CASE WHEN field_type = 'double' THEN content::DOUBLE END AS double_value,
    CASE WHEN field_type = 'int' THEN content::BIGINT END AS int_value,
    CASE WHEN field_type = 'string' THEN content END AS string_value,
    CASE WHEN field_type = 'bool' THEN content::BOOLEAN END AS bool_value
FROM judged_messages JOIN scalars USING (seq)
WHERE reason IS NULL
