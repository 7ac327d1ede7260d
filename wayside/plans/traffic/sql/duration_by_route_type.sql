-- The ten longest mean durations, with a trip counted once per distinct known segment of its route.
WITH legs AS (
    SELECT delivery_id, planned_duration_min, unnest(list_distinct(route_segments)) AS segment_id
    FROM assignments
)
SELECT road_type, priority, avg(planned_duration_min) AS avg_duration
FROM legs
JOIN roads USING (segment_id)
JOIN deliveries USING (delivery_id)
JOIN truck_profiles USING (truck_id)
GROUP BY ALL
ORDER BY avg_duration DESC NULLS FIRST, road_type NULLS LAST, priority NULLS LAST
LIMIT 10
