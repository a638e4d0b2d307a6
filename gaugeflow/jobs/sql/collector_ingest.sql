WITH
-- include collected_points
SELECT * FROM collected_points
