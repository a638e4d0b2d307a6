WITH
-- include points
,
centred AS (
    SELECT
        seq, point_time, host, topic, temperature,
        median(temperature) OVER batch AS median_temperature,
        count(*) OVER batch AS n_points
    FROM points
    WHERE isfinite(temperature)
    WINDOW batch AS (PARTITION BY host, topic, time_bucket(INTERVAL 1 MINUTE, point_time))
)
SELECT * FROM centred
WHERE n_points >= 10
WINDOW batch AS (PARTITION BY host, topic, time_bucket(INTERVAL 1 MINUTE, point_time))
QUALIFY abs(temperature - median_temperature) - 5 * median(abs(temperature - median_temperature)) OVER batch > 1e-9
