-- Every point once for each multiple of 15 seconds that lies 0 to 300 seconds after it.
SELECT * EXCLUDE (instant), to_timestamp(instant) AS eval_ts, (instant * 1000000 - epoch_us(ts)) AS age_us
FROM (
    SELECT *, (floor(epoch(ts) / 15)::BIGINT + unnest(range(22))) * 15 AS instant
    FROM ${finite_points}
)
WHERE age_us BETWEEN 0 AND 300000000
