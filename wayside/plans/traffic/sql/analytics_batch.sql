-- The ten standing reports in long form.
SELECT report, label, measure, value::DOUBLE AS value
FROM (
    SELECT 'speed_by_road_type', road_type, 'avg_speed', avg_speed
    FROM ${speed_by_road_type}
    UNION ALL
    SELECT 'top_incident_municipalities', municipality, 'total_incidents', total_incidents
    FROM ${top_incident_municipalities}
    UNION ALL
    SELECT 'plan_by_priority', priority, unnest(['avg_distance', 'avg_duration']), unnest([avg_distance, avg_duration])
    FROM ${plan_by_priority}
    UNION ALL
    SELECT 'daily_speed', day::VARCHAR, 'avg_daily_speed', avg_daily_speed
    FROM ${daily_speed}
    UNION ALL
    SELECT 'weather_impact', condition, 'avg_speed', avg_speed
    FROM ${weather_impact}
    UNION ALL
    SELECT 'hazmat_deliveries', NULL, 'hazmat_deliveries', hazmat_deliveries
    FROM ${hazmat_deliveries}
    UNION ALL
    SELECT 'busiest_segments', segment_id, 'total_vehicles', total_vehicles
    FROM ${busiest_segments}
    UNION ALL
    SELECT 'average_costs',
           NULL,
           unnest(['avg_cost_per_km', 'avg_cost_per_hour']),
           unnest([avg_cost_per_km, avg_cost_per_hour])
    FROM ${average_costs}
    UNION ALL
    SELECT 'delivery_punctuality', assignment_id, 'arrival_diff_s', arrival_diff_s
    FROM ${delivery_punctuality}
    UNION ALL
    SELECT 'severity_distribution', severity::VARCHAR, 'incident_count', incident_count
    FROM ${severity_distribution}
) AS answers (report, label, measure, value)
