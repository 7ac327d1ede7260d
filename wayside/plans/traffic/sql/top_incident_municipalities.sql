-- The five municipalities with the most incidents.
SELECT municipality, count(*) AS total_incidents
FROM incidents
JOIN roads ON segment_id = affected_segment_id
GROUP BY ALL
ORDER BY total_incidents DESC, municipality NULLS LAST
LIMIT 5
