WITH
-- include named_writes
,
rules AS (SELECT * FROM subscription_rules WHERE db IS NOT NULL AND rp IS NOT NULL)
SELECT e.engine_name, w.seq, w.db, w.rp, w.measurement
FROM (SELECT DISTINCT engine_name FROM subscription_rules) e, named_writes w
WHERE CASE
    WHEN e.engine_name IN (SELECT engine_name FROM rules WHERE rule_kind = 'include')
    THEN (e.engine_name, w.db, w.rp) IN (SELECT engine_name, db, rp FROM rules WHERE rule_kind = 'include')
    ELSE (e.engine_name, w.db, w.rp) NOT IN (SELECT engine_name, db, rp FROM rules WHERE rule_kind = 'exclude')
END
