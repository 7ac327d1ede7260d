-- The points at or left of their model's middle, with the model's totals.
WITH sided AS (
    SELECT *, x <= (min(x) OVER (PARTITION BY model_id) + max(x) OVER (PARTITION BY model_id)) / 2 AS is_kept
    FROM mesh_vertices
)
SELECT model_id, vertex_id, x, y, z, r, g, b,
       count(*) FILTER (is_kept) OVER (PARTITION BY model_id) AS kept_points,
       count(*) FILTER (NOT is_kept) OVER (PARTITION BY model_id) AS removed_points
FROM sided
QUALIFY is_kept
