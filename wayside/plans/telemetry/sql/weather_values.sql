-- The gridded values of the weather service over the twelve hours of its dashboard.
SELECT *, substr(metric, length('mars_insight_') + 1) AS gauge
FROM ${gridded_values}
WHERE starts_with(metric, 'mars_insight_')
  AND eval_ts BETWEEN TIMESTAMPTZ '2025-03-16 12:00:00+00' AND TIMESTAMPTZ '2025-03-17 00:00:00+00'
