-- Means per instant and municipality, with a reading repeated for each observation of its segment and hour.
SELECT reading.timestamp,
       municipality,
       avg(avg_speed_kph) AS avg_speed,
       avg(vehicle_count) AS avg_vehicles,
       strftime(make_timestamp(epoch_us(reading.timestamp)), '%Y-%m-%d %H:%M') AS time
FROM historical_speeds AS reading
LEFT JOIN roads USING (segment_id)
LEFT JOIN weather
  ON nearest_segment_id = segment_id
 AND floor(epoch(weather.timestamp) / 3600) = floor(epoch(reading.timestamp) / 3600)
GROUP BY ALL
