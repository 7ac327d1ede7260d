-- Incidents of severity 3 and above.
SELECT incident_id, type, severity, timestamp, affected_segment_id
FROM incidents
WHERE severity >= 3
