WITH
-- include machine_logs
,
training_values AS (
    SELECT feature_name, number
    FROM (UNPIVOT training_set ON COLUMNS(* EXCLUDE (row_id, label)) INTO NAME feature_name VALUE number)
    WHERE label IN (0, 1) AND isfinite(number)
    QUALIFY count(*) OVER (PARTITION BY row_id) = 39
),
trained AS (
    SELECT key, min(number) AS train_min, max(number) AS train_max, avg(number) AS train_mean
    FROM feature_keys LEFT JOIN training_values ON feature_name = lower(key)
    GROUP BY key
)
SELECT
    lower(key) AS feature_name, train_min, train_max, train_mean,
    count(number) AS n_live,
    avg(number) AS live_mean,
    count(*) FILTER (number < train_min) AS n_below,
    count(*) FILTER (number > train_max) AS n_above
FROM trained
LEFT JOIN (SELECT * FROM log_features WHERE seq IN (SELECT seq FROM machine_logs WHERE reason IS NULL)) USING (key)
GROUP BY key, train_min, train_max, train_mean
