-- The ten trips that are planned to arrive furthest behind schedule.
SELECT assignment_id,
       delivery_id,
       (epoch_us(planned_arrival_utc) - epoch_us(scheduled_arrival_utc)) / 1e6 AS arrival_diff_s
FROM assignments
JOIN deliveries USING (delivery_id)
ORDER BY arrival_diff_s DESC NULLS LAST, assignment_id
LIMIT 10
