-- The ten largest vehicle totals, after the segments that never counted any.
SELECT segment_id, sum(vehicle_count)::BIGINT AS total_vehicles
FROM historical_speeds
GROUP BY ALL
ORDER BY total_vehicles DESC NULLS FIRST, segment_id
LIMIT 10
