-- Readings and their means per municipality and five minutes.
SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300) AS window_start,
       municipality,
       count(*) AS readings,
       avg(avg_speed_kph) AS avg_speed,
       avg(vehicle_count) AS avg_vehicles
FROM historical_speeds
LEFT JOIN roads USING (segment_id)
GROUP BY ALL
