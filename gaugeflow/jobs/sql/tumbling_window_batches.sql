WITH
-- include points
SELECT
    window_start,
    window_start + INTERVAL 1 SECOND AS window_end,
    count(*) AS n_points,
    first(seq ORDER BY point_time, seq) AS first_seq,
    last(seq ORDER BY point_time, seq) AS last_seq,
    min(finite_temperature) AS min_temperature,
    max(finite_temperature) AS max_temperature,
    avg(finite_temperature) AS mean_temperature
FROM (SELECT *, time_bucket(INTERVAL 1 SECOND, point_time) AS window_start FROM points)
GROUP BY window_start
