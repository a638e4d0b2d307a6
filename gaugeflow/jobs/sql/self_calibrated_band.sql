WITH RECURSIVE
-- include points
,
passes AS (
    SELECT host, topic, count(*) AS n_readings, list(temperature) AS kept, 0 AS n_rounds
    FROM points WHERE isfinite(temperature) GROUP BY host, topic HAVING count(*) >= 30
    UNION ALL
    SELECT
        host, topic, n_readings,
        list_filter(kept, lambda x: abs(x - mean) - reach <= 1e-9) AS remaining,
        n_rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) AS reach FROM passes)
    WHERE n_rounds < 10 AND len(remaining) < len(kept)
)
SELECT
    host, topic, n_readings, len(kept) AS n_kept, n_rounds,
    list_avg(kept) - 3 * list_stddev_pop(kept) AS low_limit,
    list_avg(kept) + 3 * list_stddev_pop(kept) AS high_limit
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY host, topic)
