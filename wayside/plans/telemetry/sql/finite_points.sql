-- One finite value per series and time, with the labels that jobs group by.
SELECT metric,
       series,
       coalesce(labels['job'], '') AS job,
       coalesce(labels['datname'], '') AS datname,
       coalesce(labels['state'], '') AS state,
       coalesce(labels['sol'], '') AS sol,
       coalesce(labels['stat'], '') AS stat,
       coalesce(labels['dir'], '') AS dir,
       coalesce(labels['deg'], '') AS deg,
       ts,
       max(value) AS value
FROM ${named_samples}
WHERE isfinite(value)
GROUP BY ALL
