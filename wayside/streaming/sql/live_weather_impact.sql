-- Per hour and rain condition, all pairs of a reading and an observation of the same segment and hour.
SELECT to_timestamp(floor(epoch(reading.timestamp) / 3600) * 3600) AS hour_start,
       if(precip_mm_h > 0, 'Rainy', 'Dry') AS condition,
       count(*) AS pairs,
       avg(avg_speed_kph) AS avg_speed
FROM historical_speeds AS reading
JOIN weather
  ON nearest_segment_id = segment_id
 AND floor(epoch(weather.timestamp) / 3600) = floor(epoch(reading.timestamp) / 3600)
GROUP BY ALL
