-- Vehicle counts of the readings on each type of road.
SELECT road_type, avg(vehicle_count) AS avg_volume, min(vehicle_count) AS min_volume, max(vehicle_count) AS max_volume
FROM roads
JOIN historical_speeds USING (segment_id)
GROUP BY ALL
