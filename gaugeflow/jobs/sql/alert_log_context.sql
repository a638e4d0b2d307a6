WITH
-- include points
,
-- include machine_logs
SELECT p.seq, p.point_time, p.host, p.temperature, l.seq AS log_seq, l.point_time AS log_time, l.asset_id
FROM points p
LEFT JOIN machine_logs l
    ON l.host = p.host AND epoch_us(l.point_time) BETWEEN epoch_us(p.point_time) - 60000000 AND epoch_us(p.point_time)
WHERE p.alerts
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY l.point_time DESC, l.seq DESC) = 1
