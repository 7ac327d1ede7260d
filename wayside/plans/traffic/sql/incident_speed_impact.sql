-- Mean speed in the half hour before and after each incident, from the pairs of incidents and readings.
WITH pairs AS (
    SELECT incident_id,
           type,
           severity,
           avg_speed_kph,
           epoch_us(reading.timestamp) - epoch_us(incidents.timestamp) AS later_by
    FROM incidents
    JOIN historical_speeds AS reading ON segment_id = affected_segment_id
),
per_incident AS (
    SELECT incident_id,
           type,
           severity,
           avg(avg_speed_kph) FILTER (later_by >= -1800e6 AND later_by < 0) AS mean_before,
           avg(avg_speed_kph) FILTER (later_by >= 0 AND later_by < 1800e6) AS mean_after
    FROM pairs
    GROUP BY ALL
)
SELECT type, severity, count(*) AS incident_count, avg(mean_before) AS speed_before, avg(mean_after) AS speed_after
FROM per_incident
WHERE mean_before IS NOT NULL AND mean_after IS NOT NULL
GROUP BY ALL
