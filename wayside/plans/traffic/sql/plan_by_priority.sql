-- Mean planned distance and duration per priority.
SELECT priority, avg(planned_distance_km) AS avg_distance, avg(planned_duration_min) AS avg_duration
FROM deliveries
JOIN assignments USING (delivery_id)
GROUP BY ALL
