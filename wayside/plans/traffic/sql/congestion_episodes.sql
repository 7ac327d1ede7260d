-- Runs of readings below half of free flow that are at most ten minutes apart.
WITH marked AS (
    SELECT *,
           lag(pct_freeflow) OVER in_time < 0.5
               AND epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER in_time <= 600e6 AS goes_on
    FROM historical_speeds
    WHERE pct_freeflow IS NOT NULL
    WINDOW in_time AS (PARTITION BY segment_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY segment_id ORDER BY timestamp) AS episode
    FROM marked
    WHERE pct_freeflow < 0.5
)
SELECT segment_id,
       min(timestamp) AS started,
       max(timestamp) AS ended,
       count(*) AS readings,
       min(pct_freeflow) AS min_pct_freeflow
FROM numbered
GROUP BY segment_id, episode
