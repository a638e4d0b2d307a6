SELECT seq, point_time, host, topic, temperature, humidity, ts, 243.12 * g / (17.62 - g) AS dew_point
FROM (
    SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g
    FROM point_data
    WHERE temperature BETWEEN -45 AND 60 AND humidity > 0 AND humidity <= 100
)
