-- The occupied cells of size 0.99, on a grid that starts half a cell below each model.
SELECT model_id, i, j, k, count(*) AS point_count, avg(r) AS r, avg(g) AS g, avg(b) AS b
FROM (
    SELECT *,
           floor((x - (min(x) OVER model - 0.495)) / 0.99)::BIGINT AS i,
           floor((y - (min(y) OVER model - 0.495)) / 0.99)::BIGINT AS j,
           floor((z - (min(z) OVER model - 0.495)) / 0.99)::BIGINT AS k
    FROM mesh_vertices
    WINDOW model AS (PARTITION BY model_id)
)
GROUP BY ALL
