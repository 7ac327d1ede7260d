-- The wind counts of the eight main directions, or without a direction.
SELECT series, ts, value
FROM ${named_samples}
WHERE metric = 'mars_insight_wind_dir_counts'
  AND labels['job'] = 'custom_exporter'
  AND regexp_full_match(coalesce(labels['sol'], ''), '[0-9]+')
  AND coalesce(labels['dir'], '') IN ('', 'N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW')
