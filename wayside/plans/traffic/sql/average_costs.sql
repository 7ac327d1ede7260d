-- Mean tariffs of all deliveries.
SELECT avg(per_km_cost_rand) AS avg_cost_per_km, avg(per_hour_cost_rand) AS avg_cost_per_hour
FROM deliveries
