-- Every sample with the text that names its series.
SELECT *,
       array_to_string([entry.key || '=' || coalesce(entry.value, '') FOR entry IN list_sort(map_entries(labels))], ',')
           AS series
FROM metric_samples
