-- Cache hits in percent of all blocks, wherever both rates exist.
WITH rates AS ${counter_rates}
SELECT series, eval_ts, 100 * hits.rate / nullif(hits.rate + misses.rate, 0) AS hit_pct
FROM rates AS hits
JOIN rates AS misses USING (series, eval_ts)
WHERE hits.metric = 'pg_stat_database_blks_hit' AND misses.metric = 'pg_stat_database_blks_read'
