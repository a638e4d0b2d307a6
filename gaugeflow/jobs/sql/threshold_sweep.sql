WITH
-- include points
,
limits AS (
    SELECT low::INTEGER AS low_limit, high::INTEGER AS high_limit
    FROM range(16, 23) AS lows(low), range(23, 31) AS highs(high)
)
SELECT
    low_limit, high_limit,
    count(seq) AS n_alerts,
    count(DISTINCT (host, topic)) FILTER (seq IS NOT NULL) AS n_series,
    n_alerts / (SELECT nullif(count(*), 0) FROM points) AS alert_share
FROM limits
LEFT JOIN (SELECT *, coalesce(temperature, 0) AS t FROM points WHERE NOT isnan(t)) ON t < low_limit OR t > high_limit
GROUP BY low_limit, high_limit
