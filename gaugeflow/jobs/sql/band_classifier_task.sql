SELECT 'point_classifier_results' AS measurement, seq, point_time, host, topic, temperature, humidity, ts
FROM point_data
WHERE temperature IS NULL OR (NOT isnan(temperature) AND (temperature < 20 OR temperature > 25))
