WITH
-- include named_writes
SELECT db, measurement, (row_number() OVER (PARTITION BY db ORDER BY measurement))::INTEGER AS list_position
FROM (SELECT DISTINCT db, measurement FROM named_writes)
