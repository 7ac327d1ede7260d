-- Samples per metric and UTC day, on either side of the retention limit.
SELECT metric,
       make_timestamp(epoch_us(ts))::DATE AS day,
       count(*) FILTER (ts >= TIMESTAMPTZ '2025-03-02 00:00:00+00') AS kept,
       count(*) FILTER (ts < TIMESTAMPTZ '2025-03-02 00:00:00+00') AS expired
FROM metric_samples
GROUP BY ALL
