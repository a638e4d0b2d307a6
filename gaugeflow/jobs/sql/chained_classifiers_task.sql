SELECT 'point_classifier_results' AS measurement, seq, point_time, host, topic, temperature, humidity, ts
FROM point_data
WHERE temperature > 25 AND NOT isnan(temperature) AND humidity > 25 AND NOT isnan(humidity)
