-- The rows of `texts` with `document`: their payload if it is one strict JSON object, else null.
-- DuckDB also reads NaN, infinities and trailing commas, so these are looked for outside the strings.
documents AS (
    SELECT
        * EXCLUDE (bare),
        CASE
            WHEN json_valid(payload)
                AND regexp_matches(bare, '^\s*\{')
                AND NOT regexp_matches(bare, '(?i)nan|inf|,\s*[\]}]')
                AND len(list_filter(
                    regexp_extract_all(bare, '[0-9][0-9.eE+-]*'),
                    lambda number: NOT coalesce(isfinite(try_cast(number AS DOUBLE)), false)
                )) = 0
            THEN payload
        END AS document
    FROM (SELECT *, regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g') AS bare FROM texts)
)
