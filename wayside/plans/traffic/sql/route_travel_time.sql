WITH usable AS (
    SELECT segment_id, hour(timezone('UTC', "timestamp")) AS hour, avg_speed_kph::DOUBLE AS speed
    FROM historical_speeds WHERE avg_speed_kph > 0 AND avg_speed_kph <= 250
), hourly AS (SELECT segment_id, hour, avg(speed) AS hourly_speed FROM usable GROUP BY ALL
), usual AS (SELECT segment_id, avg(speed) AS usual_speed FROM usable GROUP BY ALL
), timed AS (
    SELECT assignment_id, count(*) AS timed_legs,
           sum(0.06 * length_m::DOUBLE / coalesce(hourly_speed, usual_speed)) AS travel_min
    FROM (SELECT assignment_id, hour(timezone('UTC', planned_departure_utc)) AS hour,
                 unnest(route_segments) AS segment_id
          FROM assignments)
    JOIN roads USING (segment_id) JOIN usual USING (segment_id) LEFT JOIN hourly USING (segment_id, hour)
    WHERE length_m >= 0
    GROUP BY ALL
)
SELECT assignment_id, coalesce(len(route_segments), 0) AS legs, coalesce(timed_legs, 0) AS timed_legs, travel_min,
       CASE WHEN timed.timed_legs = len(route_segments)
            THEN (epoch_us(scheduled_arrival_utc) - epoch_us(planned_departure_utc)) / 60e6 - travel_min END AS spare_min
FROM assignments LEFT JOIN deliveries USING (delivery_id) LEFT JOIN timed USING (assignment_id)
