WITH
counted AS (
    SELECT host, time_bucket(INTERVAL 10 SECOND, received_at) AS interval_start, count(*) AS n
    FROM sensor_messages GROUP BY ALL
),
watched AS (
    SELECT
        host,
        unnest(generate_series(min(interval_start), (SELECT max(interval_start) FROM counted), INTERVAL 10 SECOND))
            AS interval_start
    FROM counted GROUP BY host
)
SELECT host, interval_start, if(n IS NULL, 'dead', 'alive') AS liveness, coalesce(n, 0) AS collected
FROM watched LEFT JOIN counted USING (host, interval_start)
QUALIFY liveness IS DISTINCT FROM lag(liveness) OVER (PARTITION BY host ORDER BY interval_start)
