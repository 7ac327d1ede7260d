-- Each incident weighs as much as its segment has readings, and at least 1.
WITH weighted AS (
    SELECT municipality,
           type,
           greatest((SELECT count(*) FROM historical_speeds WHERE segment_id = roads.segment_id), 1) AS weight
    FROM incidents
    JOIN roads ON segment_id = affected_segment_id
)
SELECT municipality, type, sum(weight)::BIGINT AS total_incidents
FROM weighted
GROUP BY ALL
