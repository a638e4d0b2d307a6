WITH
-- include points
SELECT
    host,
    time_bucket(INTERVAL 1 MINUTE, point_time) AS window_start,
    count(*) AS n_points,
    count(*) FILTER (alerts) AS n_alerts
FROM points
GROUP BY ALL
