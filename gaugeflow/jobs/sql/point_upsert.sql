SELECT
    host, topic, point_time,
    arg_max(temperature, seq) FILTER (temperature IS NOT NULL) AS temperature,
    arg_max(humidity, seq) FILTER (humidity IS NOT NULL) AS humidity,
    arg_max(ts, seq) FILTER (ts IS NOT NULL) AS ts,
    max(seq) AS last_seq
FROM point_data
GROUP BY host, topic, point_time
