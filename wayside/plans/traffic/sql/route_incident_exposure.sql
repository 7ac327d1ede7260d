-- The incidents on each trip's route between its departure and its arrival.
WITH hits AS (
    SELECT assignment_id, incident_id, severity
    FROM (SELECT *, unnest(list_distinct(route_segments)) AS segment_id FROM assignments)
    JOIN incidents
      ON affected_segment_id = segment_id
     AND timestamp BETWEEN planned_departure_utc AND planned_arrival_utc
)
SELECT assignment_id, count(incident_id) AS incident_count, max(severity) AS max_severity
FROM assignments
LEFT JOIN hits USING (assignment_id)
GROUP BY ALL
