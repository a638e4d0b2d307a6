SELECT
    seq, point_time, window_start,
    first_value(own.host) OVER newest_first AS host,
    first_value(own.topic) OVER newest_first AS topic,
    first_value(own.host) OVER newest_first IS DISTINCT FROM own.host
        OR first_value(own.topic) OVER newest_first IS DISTINCT FROM own.topic AS retagged
FROM (SELECT *, time_bucket(INTERVAL 1 SECOND, point_time) AS window_start FROM ts_data) own
WINDOW newest_first AS (PARTITION BY window_start ORDER BY point_time DESC, seq DESC)
