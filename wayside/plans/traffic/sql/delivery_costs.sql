-- A row per trip of a delivery on a known truck, and one for such a delivery without trips.
SELECT commodity, per_km_cost_rand AS cost_per_km, max_weight_tons
FROM deliveries
JOIN truck_profiles USING (truck_id)
LEFT JOIN assignments USING (delivery_id)
