-- A row per element of every route.
WITH legs AS (
    SELECT assignment_id,
           unnest(route_segments) AS element,
           generate_subscripts(route_segments, 1) - 1 AS position
    FROM assignments
)
SELECT assignment_id,
       position::INTEGER AS position,
       element AS segment_id,
       roads.segment_id IS NOT NULL AS known,
       element IS NOT NULL AND position = min(position) OVER (PARTITION BY assignment_id, element) AS first_visit,
       road_type
FROM legs
LEFT JOIN roads ON roads.segment_id = element
