WITH
counted AS (
    SELECT time_bucket(INTERVAL 10 SECOND, point_time) AS interval_start, count(*) AS n FROM point_data GROUP BY ALL
),
intervals AS (
    SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 10 SECOND)) AS interval_start
    FROM counted
)
SELECT
    interval_start,
    coalesce(n, 0) AS collected,
    if(collected <= 0, 'dead', 'alive') AS liveness,
    printf('node ''from'' in task ''point_classifier'' is %s: %.3f points/10s.', liveness, collected::DOUBLE) AS message
FROM intervals LEFT JOIN counted USING (interval_start)
