-- The width of each text column of the exported datasets, and the range and median of each numeric one.
WITH mix AS ${incident_mix},
speeds AS ${speed_by_incident_type},
costs AS ${delivery_costs},
texts (dataset, column_name, longest) AS (
    SELECT 'Incidents_by_Municipality', 'municipality', max(length(municipality)) FROM mix
    UNION ALL SELECT 'Incidents_by_Municipality', 'type', max(length(type)) FROM mix
    UNION ALL SELECT 'Speed_by_RoadType', 'road_type', max(length(road_type)) FROM speeds
    UNION ALL SELECT 'Speed_by_RoadType', 'incident_type', max(length(incident_type)) FROM speeds
    UNION ALL SELECT 'Delivery_Costs', 'commodity', max(length(commodity)) FROM costs
),
numbers (dataset, column_name, cells) AS (
    SELECT 'Incidents_by_Municipality', 'total_incidents', list(total_incidents::DOUBLE) FROM mix
    UNION ALL SELECT 'Speed_by_RoadType', 'avg_speed', list(avg_speed) FROM speeds
    UNION ALL SELECT 'Delivery_Costs', 'cost_per_km', list(cost_per_km::DOUBLE) FROM costs
    UNION ALL SELECT 'Delivery_Costs', 'max_weight_tons', list(max_weight_tons::DOUBLE) FROM costs
)
SELECT dataset, column_name, false AS is_numeric, (greatest(longest, length(column_name)) + 3)::INTEGER AS text_width
FROM texts
UNION ALL BY NAME
SELECT dataset,
       column_name,
       true AS is_numeric,
       list_min(cells) AS min_value,
       list_median(cells) AS median_value,
       list_max(cells) AS max_value
FROM numbers
