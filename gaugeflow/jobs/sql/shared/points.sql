-- The sensor points without copies, with the band's verdict and their finite readings.
points AS (
    SELECT
        *,
        temperature IS NULL OR (NOT isnan(temperature) AND (temperature < 20 OR temperature > 25)) AS alerts,
        CASE WHEN isfinite(temperature) THEN temperature END AS finite_temperature,
        CASE WHEN isfinite(humidity) THEN humidity END AS finite_humidity
    FROM (SELECT DISTINCT ON (seq) * FROM point_data)
)
