WITH
-- include points
SELECT host, topic, seq, point_time, temperature, humidity, alerts AS in_alert
FROM points
QUALIFY row_number() OVER (PARTITION BY host, topic ORDER BY point_time DESC, seq DESC) = 1
