texts AS (SELECT * FROM bus_messages),
-- include scalars
,
-- Each bus message with the reason why it is invalid, null if it is valid.
judged_messages AS (
    SELECT
        *,
        CASE
            WHEN payload IS NULL THEN 'read_failed'
            WHEN topic IS NULL OR topic = '' THEN 'no_topic'
            WHEN document IS NULL THEN 'malformed'
            WHEN seq NOT IN (SELECT seq FROM scalars) THEN 'no_fields'
        END AS reason
    FROM documents
)
