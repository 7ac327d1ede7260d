-- All database panels over the six hours of their dashboard.
WITH gauges AS (SELECT * FROM ${gridded_values} WHERE job = 'postgres_exporter'),
counters AS ${counter_rates},
states AS ${connections_by_state},
panels (panel, series, eval_ts, value) AS (
    SELECT 'uptime', series, eval_ts, epoch(eval_ts) - value FROM gauges WHERE metric = 'process_start_time_seconds'
    UNION ALL
    SELECT 'size_gib', series, eval_ts, value / 1024 ** 3 FROM gauges WHERE metric = 'pg_database_size_bytes'
    UNION ALL
    SELECT 'connections_by_state', 'datname=' || datname || ',state=' || state, eval_ts, connections FROM states
    UNION ALL
    SELECT 'connections', 'datname=' || datname, eval_ts, sum(connections) FROM states GROUP BY ALL
    UNION ALL
    SELECT 'tuples_per_second', series, eval_ts, rate FROM counters WHERE metric = 'pg_stat_database_tup_returned'
    UNION ALL
    SELECT 'commit_rate', series, eval_ts, rate FROM counters WHERE metric = 'pg_stat_database_xact_commit'
    UNION ALL
    SELECT 'rollback_rate', series, eval_ts, rate FROM counters WHERE metric = 'pg_stat_database_xact_rollback'
    UNION ALL
    SELECT 'cache_hit_ratio', series, eval_ts, hit_pct FROM ${cache_hit_ratio}
    UNION ALL
    SELECT 'transactions_per_second', series, eval_ts, tps FROM ${transactions_per_second}
)
SELECT *
FROM panels
WHERE eval_ts BETWEEN TIMESTAMPTZ '2025-03-16 18:00:00+00' AND TIMESTAMPTZ '2025-03-17 00:00:00+00'
