WITH
-- include points
,
delays AS (
    SELECT host, greatest(0, max(epoch_us(point_time)) OVER arrived_before - epoch_us(point_time)) AS delay
    FROM points
    WINDOW arrived_before AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    host,
    count(*) AS n_points,
    count(*) FILTER (delay > 1000000) AS n_late_1s,
    count(*) FILTER (delay > 10000000) AS n_late_10s,
    count(*) FILTER (delay > 60000000) AS n_late_60s,
    max(delay) AS max_delay_us
FROM delays
GROUP BY host
