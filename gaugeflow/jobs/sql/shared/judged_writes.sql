-- include named_writes
,
-- Each mixed point with the names of the per-point nodes that it passes.
judged_writes AS (
    SELECT
        *,
        coalesce(fields_double['temperature'], 0) AS t,
        coalesce(fields_double['humidity'], 0) AS h,
        [
            'profiling',
            if(NOT isnan(t) AND (t < 20 OR t > 25), 'band', 'profiling'),
            if(NOT isnan(t) AND t > 25, 'temperature', 'profiling'),
            if(NOT isnan(h) AND h > 25, 'humidity', 'profiling')
        ] AS passed
    FROM named_writes
)
