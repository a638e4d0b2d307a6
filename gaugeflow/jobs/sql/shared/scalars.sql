-- include documents
,
-- The top-level numbers, strings and booleans of each document. Of a repeated key the last counts.
scalars AS (
    SELECT
        seq,
        key AS field_name,
        value ->> '$' AS content,
        CASE
            WHEN type IN ('BIGINT', 'UBIGINT') AND try_cast(content AS BIGINT) IS NOT NULL THEN 'int'
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type = 'BOOLEAN' THEN 'bool'
            ELSE 'double'
        END AS field_type
    FROM (
        SELECT d.seq, e.key, e.value, e.type
        FROM documents d, json_each(d.document) e
        QUALIFY row_number() OVER (PARTITION BY d.seq, e.key ORDER BY e.id DESC) = 1
    )
    WHERE type NOT IN ('NULL', 'OBJECT', 'ARRAY')
)
