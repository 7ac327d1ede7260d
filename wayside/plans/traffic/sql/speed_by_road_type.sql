-- Mean speed of the readings on each type of road.
SELECT road_type, avg(avg_speed_kph) AS avg_speed
FROM roads
JOIN historical_speeds USING (segment_id)
GROUP BY ALL
