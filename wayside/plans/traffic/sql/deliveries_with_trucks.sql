-- Every delivery on a known truck.
SELECT delivery_id, origin_name, destination_name, max_weight_tons, hazmat
FROM deliveries
JOIN truck_profiles USING (truck_id)
