-- Mean speed over all pairs of a reading and an incident of the same known segment, a column per type.
SELECT road_type,
       avg(avg_speed_kph) FILTER (type = 'accident') AS accident,
       avg(avg_speed_kph) FILTER (type = 'roadwork') AS roadwork,
       avg(avg_speed_kph) FILTER (type = 'closure') AS closure,
       avg(avg_speed_kph) FILTER (type = 'hazard') AS hazard
FROM roads
JOIN historical_speeds USING (segment_id)
JOIN incidents ON affected_segment_id = segment_id
GROUP BY ALL
