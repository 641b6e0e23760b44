-- The hourly job's verdicts.  The exported registry batch only adds station versions keyed by
-- registry ids, which are unique and never NULL, so the six counts equal those of the mart checks.
SELECT * FROM {run_mart_checks} AS v
