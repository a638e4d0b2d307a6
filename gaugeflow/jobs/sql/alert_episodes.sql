WITH
-- include points
,
numbered AS (
    SELECT *, count(*) FILTER (NOT alerts) OVER in_order AS episode, lead(point_time) OVER in_order AS next_time
    FROM points
    WINDOW in_order AS (PARTITION BY host, topic ORDER BY point_time, seq)
)
SELECT
    first(seq ORDER BY point_time, seq) AS first_seq,
    host, topic,
    min(point_time) AS start_time,
    max(point_time) AS end_time,
    count(*) AS n_points,
    min(finite_temperature) AS min_temperature,
    max(finite_temperature) AS max_temperature,
    last(next_time ORDER BY point_time, seq) AS recovered_at
FROM numbered
WHERE alerts
GROUP BY host, topic, episode
