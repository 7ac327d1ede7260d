-- Daily means over all pairs of a reading and an observation of its segment, of any date.
SELECT make_timestamp(epoch_us(reading.timestamp))::DATE AS day,
       avg(avg_speed_kph) AS avg_speed,
       avg(precip_mm_h) AS avg_rain
FROM historical_speeds AS reading
JOIN weather ON nearest_segment_id = segment_id
GROUP BY ALL
