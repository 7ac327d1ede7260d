-- The latest value of each series and window, with its labels.
SELECT * EXCLUDE (ts, age_us, value), arg_max(value, ts) AS value
FROM ${window_members}
GROUP BY ALL
