WITH trips AS (
    SELECT truck_id, epoch_us(planned_departure_utc) AS departure, epoch_us(planned_arrival_utc) AS arrival,
           unnest(range(floor(departure / 86400e6)::BIGINT, ceil(arrival / 86400e6)::BIGINT)) AS day
    FROM assignments JOIN deliveries USING (delivery_id) JOIN truck_profiles USING (truck_id)
    WHERE planned_arrival_utc > planned_departure_utc AND status IS DISTINCT FROM 'cancelled'
), parts AS (
    SELECT truck_id, day, greatest(departure, day * 86400000000) AS opens, least(arrival, (day + 1) * 86400000000) AS closes
    FROM trips
), stretches AS (
    SELECT *, lead(moment) OVER (PARTITION BY truck_id, day ORDER BY moment) - moment AS length
    FROM (SELECT DISTINCT truck_id, day, unnest([opens, closes]) AS moment FROM parts)
), loads AS (
    SELECT truck_id, day, moment, length, count(*) AS load, count(*) FILTER (WHERE opens = moment) AS begun
    FROM stretches JOIN parts USING (truck_id, day)
    WHERE opens <= moment AND moment < closes
    GROUP BY ALL
)
SELECT truck_id, DATE '1970-01-01' + loads.day::INTEGER AS day, sum(begun)::BIGINT AS trips,
       sum(length) / 60e6 AS busy_min, sum(if(load >= 2, length, 0)) / 60e6 AS double_booked_min, max(load) AS peak_trips
FROM loads
GROUP BY truck_id, loads.day
