-- The mixed points with the default database and retention policy filled in.
named_writes AS (
    SELECT * REPLACE (coalesce(nullif(db, ''), 'bus') AS db, coalesce(nullif(rp, ''), 'autogen') AS rp)
    FROM point_writes
)
