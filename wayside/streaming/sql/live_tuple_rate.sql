-- The five-minute rate of rows read.
SELECT series, eval_ts, rate
FROM ${counter_rates}
WHERE metric = 'pg_stat_database_tup_returned'
