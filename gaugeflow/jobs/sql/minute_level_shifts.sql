WITH
-- include points
SELECT
    host, topic, window_start,
    median(temperature) AS batch_median,
    lag(median(temperature)) OVER (PARTITION BY host, topic ORDER BY window_start) AS previous_median
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, point_time) AS window_start FROM points WHERE isfinite(temperature))
GROUP BY host, topic, window_start
QUALIFY abs(batch_median - previous_median) - 1 > 1e-9
