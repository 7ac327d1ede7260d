-- Incidents of severity 3 and above, and their segments, per province and type.
SELECT province, type, count(*) AS incident_count, count(DISTINCT segment_id) AS segment_count
FROM incidents
JOIN roads ON segment_id = affected_segment_id
WHERE severity >= 3
GROUP BY ALL
