WITH
-- include named_writes
,
classifiers (field, results) AS (
    VALUES ('temperature', 'point_classifier_results'), ('humidity', 'humidity_classifier_results')
),
stored AS (
    SELECT * FROM named_writes
    UNION ALL
    SELECT w.* REPLACE (results AS measurement)
    FROM named_writes w JOIN classifiers ON fields_double[field] > 25 AND NOT isnan(fields_double[field])
    WHERE (db, rp, w.measurement) = ('datain', 'autogen', 'point_data')
),
cells AS (
    SELECT s.*, e.key AS column_name, 'tag' AS column_kind, e.value AS string_value
    FROM stored s, unnest(map_entries(tags)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT s.*, e.key AS column_name, 'double' AS column_kind, e.value AS double_value
    FROM stored s, unnest(map_entries(fields_double)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT s.*, e.key AS column_name, 'int' AS column_kind, e.value AS int_value
    FROM stored s, unnest(map_entries(fields_int)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT s.*, e.key AS column_name, 'string' AS column_kind, e.value AS string_value
    FROM stored s, unnest(map_entries(fields_string)) AS entries(e) WHERE e.value IS NOT NULL
    UNION ALL BY NAME
    SELECT s.*, e.key AS column_name, 'bool' AS column_kind, e.value AS bool_value
    FROM stored s, unnest(map_entries(fields_bool)) AS entries(e) WHERE e.value IS NOT NULL
)
SELECT
    db, rp, measurement, seq, point_time,
    (dense_rank() OVER (PARTITION BY db, rp, measurement ORDER BY column_name, column_kind))::INTEGER AS column_position,
    column_name, column_kind, double_value, int_value, string_value, bool_value
FROM cells
