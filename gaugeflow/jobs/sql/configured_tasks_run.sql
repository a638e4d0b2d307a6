WITH
-- include judged_writes
SELECT task_id, seq, sink_kind, sink_name
FROM task_specs JOIN judged_writes ON db = from_db AND rp = from_rp
WHERE task_name IS NOT NULL AND script IS NOT NULL AND sink_name IS NOT NULL
    AND coalesce(len(list_filter(udfs, lambda u: u.udf_type IS NULL OR u.udf_name IS NULL)), 0) = 0
    AND sink_kind IN ('table', 'bus', 'log')
    AND from_db = scope_db AND from_rp = scope_rp
    AND coalesce(from_measurement = measurement, true)
    AND coalesce(len(list_filter(nodes, lambda n: n IS NULL OR NOT list_contains(passed, n))), 0) = 0
