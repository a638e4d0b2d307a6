WITH
-- include points
,
smoothed AS (
    SELECT
        seq, point_time, host, topic,
        avg(temperature) OVER (PARTITION BY host, topic ORDER BY point_time, seq ROWS 9 PRECEDING) AS m_average,
        if(20 - m_average > 1e-9 OR m_average - 25 > 1e-9, 'CRITICAL', 'OK') AS alert_level
    FROM points
    WHERE isfinite(temperature)
)
SELECT * FROM smoothed
QUALIFY alert_level IS DISTINCT FROM lag(alert_level) OVER (PARTITION BY host, topic ORDER BY point_time, seq)
