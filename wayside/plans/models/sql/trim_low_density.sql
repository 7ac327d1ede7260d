-- What is left once the weakest 5% of vertices and the unused ones are gone.
WITH strong AS (
    SELECT model_id, vertex_id
    FROM (
        SELECT *, quantile_cont(density, 0.05) FILTER (isfinite(density)) OVER (PARTITION BY model_id) AS threshold
        FROM mesh_vertices
    )
    WHERE threshold IS NULL OR (isfinite(density) AND density > threshold)
),
strong_corners AS (
    SELECT *
    FROM ${triangle_corners}
    JOIN strong USING (model_id, vertex_id)
    QUALIFY count(*) OVER (PARTITION BY model_id, triangle_id) = 3
),
kept AS (SELECT DISTINCT model_id, vertex_id, vertex_id AS survivor FROM strong_corners)
SELECT * FROM ${id_changes}
