WITH
-- include points
SELECT
    'anomalies' AS measurement, seq, point_time, host, topic, temperature, humidity, ts,
    count(*) OVER earlier AS n_earlier,
    avg(temperature) OVER earlier AS earlier_mean,
    stddev_pop(temperature) OVER earlier AS earlier_deviation
FROM points
WHERE isfinite(temperature)
WINDOW earlier AS (PARTITION BY host, topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_earlier >= 30 AND abs(temperature - earlier_mean) - 4 * earlier_deviation > 1e-9
