-- The distinct values of the labels that the dashboards filter by.
SELECT DISTINCT variable, labels[variable] AS value
FROM metric_samples
JOIN (
    VALUES ('sol', 'mars_insight_temp_celsius'),
           ('stat', 'mars_insight_temp_celsius'),
           ('datname', 'pg_stat_database_blks_hit')
) AS variables (variable, metric) USING (metric)
WHERE labels[variable] <> ''
