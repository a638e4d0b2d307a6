WITH
-- include judged_messages
,
counted AS (
    SELECT
        time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS stats_time,
        count(*) FILTER (reason IS NULL) AS received,
        count(*) FILTER (reason = 'read_failed') AS failed,
        count(*) FILTER (reason != 'read_failed') AS dropped
    FROM judged_messages GROUP BY stats_time
),
intervals AS (
    SELECT unnest(generate_series(min(stats_time), max(stats_time), INTERVAL 10 SECOND)) AS stats_time FROM counted
)
SELECT
    stats_time,
    (sum(received) OVER so_far)::BIGINT AS points_rx,
    (sum(failed) OVER so_far)::BIGINT AS read_fail,
    (sum(dropped) OVER so_far)::BIGINT AS dropped_points_invalid
FROM intervals LEFT JOIN counted USING (stats_time)
WINDOW so_far AS (ORDER BY stats_time)
