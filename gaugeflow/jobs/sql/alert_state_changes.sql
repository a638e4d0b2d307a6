WITH
-- include points
SELECT *, lag(alert_level) OVER (PARTITION BY host, topic ORDER BY point_time, seq) AS previous_level
FROM (SELECT seq, point_time, host, topic, temperature, if(alerts, 'CRITICAL', 'OK') AS alert_level FROM points)
QUALIFY alert_level IS DISTINCT FROM previous_level
