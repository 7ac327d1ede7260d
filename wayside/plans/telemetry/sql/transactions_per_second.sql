-- Commits and rollbacks per second, wherever both rates exist.
WITH rates AS ${counter_rates}
SELECT series, eval_ts, commits.rate AS commit_rate, rollbacks.rate AS rollback_rate, commit_rate + rollback_rate AS tps
FROM rates AS commits
JOIN rates AS rollbacks USING (series, eval_ts)
WHERE commits.metric = 'pg_stat_database_xact_commit' AND rollbacks.metric = 'pg_stat_database_xact_rollback'
