WITH
-- include machine_logs
SELECT
    seq, point_time, host, reason,
    CASE reason WHEN 'missing_feature' THEN first_missing WHEN 'bad_feature' THEN first_bad END AS feature_name
FROM machine_logs
WHERE reason IS NOT NULL
