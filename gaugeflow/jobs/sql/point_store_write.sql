WITH
-- include named_writes
SELECT
    db, rp, measurement,
    count(*) AS n_points,
    sum(coalesce(list_count(map_values(tags)), 0))::BIGINT AS n_tags,
    sum(
        coalesce(list_count(map_values(fields_double)), 0) + coalesce(list_count(map_values(fields_int)), 0)
        + coalesce(list_count(map_values(fields_string)), 0) + coalesce(list_count(map_values(fields_bool)), 0)
    )::BIGINT AS n_fields,
    min(point_time) AS first_time,
    max(point_time) AS last_time
FROM named_writes
GROUP BY ALL
