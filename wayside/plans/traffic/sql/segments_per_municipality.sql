-- Road segments per municipality.
SELECT municipality, count(*) AS num_segments
FROM roads
GROUP BY ALL
