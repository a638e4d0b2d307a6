texts AS (SELECT DISTINCT ON (seq) * FROM ts_data),
-- include documents
,
-- The members at each level of a machine log. Of a repeated key the last counts.
top_members AS (
    SELECT d.seq, e.key, e.value, e.type FROM documents d, json_each(d.document) e
    QUALIFY row_number() OVER (PARTITION BY d.seq, e.key ORDER BY e.id DESC) = 1
),
message_members AS (
    SELECT m.seq, e.key, e.value, e.type
    FROM (SELECT * FROM top_members WHERE key = 'Message' AND type = 'OBJECT') m, json_each(m.value) e
    QUALIFY row_number() OVER (PARTITION BY m.seq, e.key ORDER BY e.id DESC) = 1
),
log_members AS (
    SELECT m.seq, e.key, e.value ->> '$' AS content
    FROM (SELECT * FROM message_members WHERE key = 'Log' AND type = 'OBJECT') m, json_each(m.value) e
    QUALIFY row_number() OVER (PARTITION BY m.seq, e.key ORDER BY e.id DESC) = 1
),
feature_keys AS (
    SELECT place, CASE WHEN place = 6 THEN 'ilsts1' ELSE 'Name' || (place - (place > 6)::INTEGER) END AS key
    FROM range(1, 40) AS places(place)
),
log_features AS (
    SELECT
        seq, place, key, content,
        CASE
            WHEN regexp_full_match(content, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(content AS DOUBLE))
            THEN try_cast(content AS DOUBLE)
        END AS number
    FROM (SELECT seq, place, key FROM texts, feature_keys) LEFT JOIN log_members USING (seq, key)
),
-- The logs without copies, each with its asset and features or what is wrong with it.
machine_logs AS (
    SELECT
        *,
        CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN asset_id IS NULL THEN 'no_asset'
            WHEN first_missing IS NOT NULL THEN 'missing_feature'
            WHEN first_bad IS NOT NULL THEN 'bad_feature'
        END AS reason
    FROM documents
    LEFT JOIN (
        SELECT seq, value ->> '$' AS asset_id FROM top_members WHERE key = 'NameOFLog' AND type = 'VARCHAR'
    ) USING (seq)
    JOIN (
        SELECT
            seq,
            list(number ORDER BY place) AS features,
            arg_min(key, place) FILTER (content IS NULL) AS first_missing,
            arg_min(key, place) FILTER (number IS NULL) AS first_bad
        FROM log_features GROUP BY seq
    ) USING (seq)
)
