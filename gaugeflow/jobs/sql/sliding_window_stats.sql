WITH
-- include points
SELECT
    host, topic, window_start,
    window_start + INTERVAL 60 SECOND AS window_end,
    count(*) AS n_points,
    avg(finite_temperature) AS mean_temperature,
    max(finite_temperature) AS max_temperature,
    avg(finite_humidity) AS mean_humidity
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, point_time) - to_seconds(unnest(range(0, 60, 10))) AS window_start
    FROM points
)
GROUP BY host, topic, window_start
