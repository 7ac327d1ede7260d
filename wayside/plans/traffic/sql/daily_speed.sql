-- Mean speed per UTC day.
SELECT make_timestamp(epoch_us(timestamp))::DATE AS day, avg(avg_speed_kph) AS avg_daily_speed
FROM historical_speeds
GROUP BY ALL
