WITH RECURSIVE
-- include judged_writes
,
active AS (
    SELECT * FROM task_specs
    WHERE scope_db = 'datain' AND scope_rp = 'autogen' AND from_db = 'datain' AND from_rp = 'autogen'
        AND sink_kind = 'table' AND task_name IS NOT NULL AND script IS NOT NULL AND sink_name IS NOT NULL
),
reached AS (
    SELECT seq, passed, measurement AS own, measurement, 0 AS hops
    FROM judged_writes WHERE db = 'datain' AND rp = 'autogen'
    UNION
    SELECT seq, passed, own, sink_name, hops + 1
    FROM reached JOIN active ON coalesce(from_measurement = measurement, true)
    WHERE coalesce(len(list_filter(nodes, lambda n: n IS NULL OR NOT list_contains(passed, n))), 0) = 0
        AND hops < (SELECT count(*) FROM active)
)
SELECT seq, measurement, min(hops) AS hops FROM reached WHERE measurement != own GROUP BY ALL
