-- The five-minute rate of every database counter, from all points of each window.
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, eval_ts ORDER BY ts) AS previous
    FROM ${window_members}
    WHERE starts_with(metric, 'pg_stat_database_') AND job = 'postgres_exporter'
),
windows AS (
    SELECT metric,
           series,
           eval_ts,
           arg_min(value, ts) AS opening,
           sum(if(value < previous, value, value - previous)) AS increase,
           (max(age_us) - min(age_us)) / 1e6 AS sampled,
           sampled / (count(*) - 1) AS gap,
           (300000000 - max(age_us)) / 1e6 AS to_start,
           min(age_us) / 1e6 AS to_end
    FROM steps
    GROUP BY metric, series, eval_ts
    HAVING count(*) >= 2
),
stretched AS (
    SELECT *,
           least(
               if(to_start >= 1.1e0 * gap, gap / 2, to_start),
               if(increase > 0 AND opening >= 0, sampled * opening / increase, NULL)
           ) AS head,
           if(to_end >= 1.1e0 * gap, gap / 2, to_end) AS tail
    FROM windows
)
SELECT metric, series, eval_ts, increase * (sampled + head + tail) / sampled / 300 AS rate
FROM stretched
