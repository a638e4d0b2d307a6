WITH
-- include points
,
hourly AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, point_time) AS hour_start, host, topic,
        count(*) FILTER (alerts) AS n_alerts,
        count(*) AS n_points
    FROM points
    GROUP BY ALL
)
SELECT hour_start, (row_number() OVER ranking)::INTEGER AS alert_rank, host, topic, n_alerts, n_points
FROM hourly
WHERE n_alerts > 0
WINDOW ranking AS (PARTITION BY hour_start ORDER BY n_alerts DESC, host NULLS LAST, topic NULLS LAST)
QUALIFY alert_rank <= 10
