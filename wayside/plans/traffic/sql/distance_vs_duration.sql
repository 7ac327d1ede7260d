-- A row per measured trip and distinct known segment of its route.
WITH legs AS (
    SELECT delivery_id, planned_distance_km, planned_duration_min, unnest(list_distinct(route_segments)) AS segment_id
    FROM assignments
    WHERE planned_distance_km IS NOT NULL AND planned_duration_min IS NOT NULL
)
SELECT planned_distance_km, planned_duration_min, priority, max_weight_tons
FROM legs
JOIN roads USING (segment_id)
JOIN deliveries USING (delivery_id)
JOIN truck_profiles USING (truck_id)
