SELECT seq, point_time, host, topic, temperature, humidity, ts, if(temperature < 20, 'live', 'trial') AS kept_by
FROM point_data
WHERE (temperature >= 19 AND temperature < 20) OR (temperature > 24 AND temperature <= 25)
