SELECT 'point_classifier_results' AS measurement, seq, point_time, host, topic, temperature, humidity, ts
FROM (SELECT * REPLACE (coalesce(temperature, 0) AS temperature) FROM point_data)
WHERE NOT isnan(temperature) AND (temperature < 20 OR temperature > 25)
