-- The last non-null value of every panel's series on both dashboards.
SELECT dashboard, panel, series, max(eval_ts) AS eval_ts, arg_max(value, eval_ts) AS value
FROM (
    SELECT 'weather' AS dashboard, * FROM ${weather_dashboard}
    UNION ALL
    SELECT 'database', * FROM ${database_dashboard}
)
WHERE value IS NOT NULL
GROUP BY ALL
