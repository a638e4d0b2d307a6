SELECT
    task_id,
    CASE
        WHEN len(faulty) > 0 THEN if(faulty[1].udf_type IS NULL, 'udf_type_missing', 'udf_name_missing')
        WHEN script IS NULL THEN 'script_missing'
        WHEN task_name IS NULL THEN 'task_name_missing'
        ELSE 'ok'
    END AS status,
    coalesce(len(udfs), 0)::INTEGER AS n_udfs,
    coalesce(len(list_filter(udfs, lambda u: lower(u.udf_type) NOT IN ('go', 'python'))), 0)::INTEGER AS n_unsupported
FROM (SELECT *, list_filter(udfs, lambda u: u.udf_type IS NULL OR u.udf_name IS NULL) AS faulty FROM task_specs)
