-- Each series' latest value against fixed thresholds and against its metric's range.
WITH newest AS (
    SELECT metric,
           series,
           arg_max(value, ts) AS latest,
           min(min(value)) OVER (PARTITION BY metric) AS low,
           max(max(value)) OVER (PARTITION BY metric) AS high
    FROM ${finite_points}
    GROUP BY metric, series
)
SELECT metric,
       series,
       latest AS value,
       if(latest >= 80, 80, 0) AS absolute_band,
       100 * (latest - low) / nullif(high - low, 0) AS range_pct,
       CASE WHEN range_pct >= 85 THEN 85 WHEN range_pct >= 70 THEN 70 ELSE 0 END AS percent_band
FROM newest
