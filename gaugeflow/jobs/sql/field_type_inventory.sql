WITH
-- include written_fields
SELECT
    db, measurement, field_name, field_type,
    count(DISTINCT seq) AS n_points,
    min(point_time) AS first_time,
    max(point_time) AS last_time,
    count(*) OVER (PARTITION BY db, measurement, field_name) > 1 AS mixed_types
FROM written_fields
GROUP BY db, measurement, field_name, field_type
