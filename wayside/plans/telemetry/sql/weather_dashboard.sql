-- All weather panels.
WITH gauges AS ${weather_values}
SELECT gauge AS panel, series, eval_ts, value
FROM gauges
WHERE gauge IN ('season_info', 'pressure_pa', 'wind_mps', 'temp_celsius', 'request_duration_seconds', 'api_up')
UNION ALL
SELECT 'freshness', series, eval_ts, epoch(eval_ts) - value FROM gauges WHERE gauge = 'last_fetch_unix'
UNION ALL
SELECT 'wind_by_dir', 'dir=' || dir, eval_ts, sum(value) FROM gauges WHERE gauge = 'wind_dir_counts' GROUP BY ALL
UNION ALL
SELECT 'wind_by_sol', 'sol=' || sol, eval_ts, sum(value) FROM gauges WHERE gauge = 'wind_dir_counts' GROUP BY ALL
UNION ALL
SELECT 'wind_by_deg', 'deg=' || deg, eval_ts, sum(value) FROM gauges WHERE gauge = 'wind_dir_counts' GROUP BY ALL
UNION ALL
SELECT 'pressure_by_stat', 'stat=' || stat, eval_ts, sum(value) FROM gauges WHERE gauge = 'pressure_pa' GROUP BY ALL
