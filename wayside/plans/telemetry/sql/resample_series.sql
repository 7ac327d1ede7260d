-- Every series on a grid of 15 seconds.
SELECT metric, series, eval_ts, value
FROM ${gridded_values}
