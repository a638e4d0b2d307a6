WITH
-- include points
SELECT
    seq, point_time, host, topic, temperature,
    avg(temperature) OVER last_ten AS m_average,
    (count(*) OVER last_ten)::INTEGER AS n_used
FROM points
WHERE isfinite(temperature)
WINDOW last_ten AS (PARTITION BY host, topic ORDER BY point_time, seq ROWS 9 PRECEDING)
