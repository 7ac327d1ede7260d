-- Trips priced one by one, then totalled.
WITH priced AS (
    SELECT commodity,
           status,
           planned_distance_km::DOUBLE * per_km_cost_rand + planned_duration_min / 60 * per_hour_cost_rand AS cost
    FROM assignments
    JOIN deliveries USING (delivery_id)
)
SELECT commodity, status, count(*) AS trips, count(cost) AS priced_trips, sum(cost) AS total_cost, avg(cost) AS avg_cost
FROM priced
GROUP BY ALL
