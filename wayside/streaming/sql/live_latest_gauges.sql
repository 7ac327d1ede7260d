-- The latest finite value of every series.
SELECT metric, series, max(ts) AS ts, arg_max(value, ts) AS value
FROM ${finite_points}
GROUP BY ALL
