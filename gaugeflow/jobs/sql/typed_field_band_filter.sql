WITH
-- include judged_writes
SELECT
    seq, point_time, t AS reading,
    CASE
        WHEN fields_double['temperature'] IS NOT NULL THEN if(t < 20, 'low', 'high')
        WHEN fields_int['temperature'] IS NOT NULL
            OR fields_string['temperature'] IS NOT NULL
            OR fields_bool['temperature'] IS NOT NULL THEN 'wrong_type'
        ELSE 'absent'
    END AS cause
FROM judged_writes
WHERE db = 'datain' AND rp = 'autogen' AND measurement = 'point_data' AND list_contains(passed, 'band')
