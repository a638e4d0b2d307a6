WITH
-- include points
SELECT
    host,
    time_bucket(INTERVAL 1 HOUR, point_time) AS hour_start,
    count(*) AS n_points,
    count(*) FILTER (alerts) AS n_band,
    count(*) FILTER (temperature IS NULL) AS n_no_temperature,
    count(*) FILTER (warm) AS n_warm,
    count(*) FILTER (humid) AS n_humid,
    count(*) FILTER (warm AND humid) AS n_both,
    count(*) FILTER (NOT warm AND NOT humid) AS n_neither,
    n_band / n_points AS band_share
FROM (
    SELECT
        *,
        coalesce(temperature > 25 AND NOT isnan(temperature), false) AS warm,
        coalesce(humidity > 25 AND NOT isnan(humidity), false) AS humid
    FROM points
)
GROUP BY host, hour_start
