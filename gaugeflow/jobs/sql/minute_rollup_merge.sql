WITH
-- include points
SELECT
    host, topic,
    time_bucket(INTERVAL 1 MINUTE, point_time) AS minute_start,
    count(*) AS n_points,
    count(finite_temperature) AS n_readings,
    min(finite_temperature) AS min_temperature,
    max(finite_temperature) AS max_temperature,
    avg(finite_temperature) AS mean_temperature,
    avg(finite_humidity) AS mean_humidity
FROM points
GROUP BY ALL
