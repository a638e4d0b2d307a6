WITH
-- include written_fields
,
readings AS (
    SELECT *, lag(reading) OVER (PARTITION BY host, counter_name ORDER BY point_time, seq) AS previous
    FROM (
        SELECT DISTINCT seq, point_time, tags['host'] AS host, field_name AS counter_name, int_value AS reading
        FROM written_fields
        WHERE db = '_stats' AND rp = 'autogen' AND measurement = 'ingest' AND field_type = 'int'
    )
)
SELECT
    host, counter_name,
    time_bucket(INTERVAL 1 HOUR, point_time) AS hour_start,
    count(*) AS n_readings,
    count(*) FILTER (reading < previous) AS n_resets,
    sum(CASE WHEN previous IS NULL THEN 0 WHEN reading < previous THEN reading ELSE reading - previous END)::BIGINT
        AS increase
FROM readings
GROUP BY ALL
