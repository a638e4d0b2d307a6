WITH
-- include collected_points
SELECT * REPLACE ('point_classifier_results' AS measurement)
FROM collected_points
WHERE temperature IS NULL OR temperature < 20 OR temperature > 25
