texts AS (SELECT * FROM sensor_messages WHERE starts_with(topic, 'temperature/') OR starts_with(topic, 'climate/')),
-- include scalars
,
collected_points AS (
    SELECT
        'point_data' AS measurement, seq, received_at AS point_time, host, topic,
        max(try_cast(content AS DOUBLE)) FILTER (field_name = 'temperature') AS temperature,
        max(try_cast(content AS DOUBLE)) FILTER (field_name = 'humidity') AS humidity,
        max(try_cast(content AS DOUBLE)) FILTER (field_name = 'ts') AS ts
    FROM texts JOIN scalars USING (seq)
    WHERE field_type IN ('int', 'double')
    GROUP BY seq, received_at, host, topic
)
