-- Deliveries on trucks that are cleared for hazardous goods.
SELECT count(*) AS hazmat_deliveries
FROM deliveries
WHERE truck_id IN (SELECT truck_id FROM truck_profiles WHERE hazmat = 1)
