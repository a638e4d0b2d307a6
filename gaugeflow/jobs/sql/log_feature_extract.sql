WITH
-- include machine_logs
SELECT seq, point_time, asset_id, features
FROM (SELECT seq FROM ts_data) JOIN machine_logs USING (seq)
WHERE reason IS NULL
