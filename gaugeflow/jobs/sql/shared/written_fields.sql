-- include named_writes
,
-- One row per mixed point and field that has a value.
written_fields AS (
    SELECT w.*, 'double' AS field_type, e.key AS field_name, e.value AS double_value
    FROM named_writes w, unnest(map_entries(fields_double)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT w.*, 'int' AS field_type, e.key AS field_name, e.value AS int_value
    FROM named_writes w, unnest(map_entries(fields_int)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT w.*, 'string' AS field_type, e.key AS field_name, e.value AS string_value
    FROM named_writes w, unnest(map_entries(fields_string)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT w.*, 'bool' AS field_type, e.key AS field_name, e.value AS bool_value
    FROM named_writes w, unnest(map_entries(fields_bool)) AS entries(e) WHERE e.value IS NOT NULL
)
