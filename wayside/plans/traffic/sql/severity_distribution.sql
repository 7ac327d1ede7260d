-- Incidents per severity.
SELECT severity, count(*) AS incident_count
FROM incidents
GROUP BY ALL
