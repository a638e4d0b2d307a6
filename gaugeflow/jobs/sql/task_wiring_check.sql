SELECT
    task_id,
    CASE
        WHEN NOT coalesce(from_db = scope_db AND from_rp = scope_rp, false) THEN 'out_of_scope'
        WHEN len(list_filter(
            nodes, lambda n: n IS NULL OR n NOT IN ('band', 'temperature', 'humidity', 'profiling', 'window', 'rfc')
        )) > 0 THEN 'unknown_node'
        WHEN len(list_filter(nodes, lambda n, i: (n = 'rfc') != (i > 1 AND nodes[i - 1] = 'window'))) > 0
            THEN 'edge_mismatch'
        WHEN sink_name IS NOT NULL AND sink_kind IN ('table', 'log') THEN 'ok'
        WHEN sink_kind = 'bus'
            AND sink_name IN (SELECT interface_name FROM bus_interfaces WHERE direction = 'publisher') THEN 'ok'
        ELSE 'unknown_sink'
    END AS status
FROM task_specs
