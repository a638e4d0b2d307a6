WITH
-- include points
SELECT
    step_start + INTERVAL 1 SECOND AS window_start,
    step_start + INTERVAL 4 SECOND AS window_end,
    count(*) AS n_points,
    min(point_time) AS first_time,
    max(point_time) AS last_time,
    avg(finite_temperature) AS mean_temperature
FROM (SELECT *, time_bucket(INTERVAL 4 SECOND, point_time) AS step_start FROM points)
WHERE point_time >= step_start + INTERVAL 1 SECOND
GROUP BY step_start
