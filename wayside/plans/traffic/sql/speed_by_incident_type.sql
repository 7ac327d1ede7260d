-- Mean speed over all pairs of a reading and an incident of the same known segment.
SELECT road_type, type AS incident_type, avg(avg_speed_kph) AS avg_speed
FROM roads
JOIN historical_speeds USING (segment_id)
JOIN incidents ON affected_segment_id = segment_id
GROUP BY ALL
