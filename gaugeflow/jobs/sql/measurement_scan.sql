WITH
-- include named_writes
SELECT
    seq, point_time, tags['host'] AS host, tags['topic'] AS topic,
    coalesce(fields_double['temperature'], fields_int['temperature']) AS temperature,
    coalesce(fields_double['humidity'], fields_int['humidity']) AS humidity,
    coalesce(fields_double['ts'], fields_int['ts']) AS ts
FROM named_writes
WHERE db = 'datain' AND rp = 'autogen' AND measurement = 'point_data'
