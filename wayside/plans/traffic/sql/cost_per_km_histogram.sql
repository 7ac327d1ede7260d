-- Twenty equal bins of the tariff per kilometre. Values are compared with the edges in whole cents.
WITH tariffs AS (
    SELECT (per_km_cost_rand * 100)::BIGINT AS cents
    FROM deliveries
    JOIN truck_profiles USING (truck_id)
    LEFT JOIN assignments USING (delivery_id)
    WHERE per_km_cost_rand IS NOT NULL
),
bins AS (
    SELECT unnest(range(1, 21)) AS bin,
           min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
           if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS span
    FROM tariffs
    HAVING count(*) > 0
)
SELECT bin::INTEGER AS bin,
       (low + span * (bin - 1) / 20) / 100 AS lower_edge,
       (low + span * bin / 20) / 100 AS upper_edge,
       (
           SELECT count(*)
           FROM tariffs
           WHERE 20 * (cents - low) >= span * (bin - 1) AND (20 * (cents - low) < span * bin OR bin = 20)
       ) AS frequency
FROM bins
