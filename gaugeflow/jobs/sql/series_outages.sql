WITH
active AS (SELECT DISTINCT host, topic, time_bucket(INTERVAL 10 SECOND, point_time) AS interval_start FROM point_data),
dead AS (
    SELECT
        host, topic,
        unnest(generate_series(min(interval_start), (SELECT max(interval_start) FROM active), INTERVAL 10 SECOND))
            AS interval_start
    FROM active GROUP BY host, topic
    EXCEPT
    SELECT * FROM active
),
runs AS (
    SELECT *, epoch_us(interval_start) - 10000000 * row_number() OVER in_order AS run
    FROM dead
    WINDOW in_order AS (PARTITION BY host, topic ORDER BY interval_start)
)
SELECT
    host, topic,
    min(interval_start) AS outage_start,
    max(interval_start) + INTERVAL 10 SECOND AS outage_end,
    count(*) AS n_intervals,
    max(interval_start) = (SELECT max(interval_start) FROM active) AS ongoing
FROM runs
GROUP BY host, topic, run
