-- The triangles that rank no worse than second by area on any of their edges.
WITH faces AS ${sound_faces},
edges AS (
    SELECT DISTINCT
           model_id,
           triangle_id,
           round(sqrt(cross_x * cross_x + cross_y * cross_y + cross_z * cross_z) / 2, 9) AS area,
           unnest([list_sort([v0, v1]), list_sort([v1, v2]), list_sort([v2, v0])]) AS edge
    FROM faces
),
surplus AS (
    SELECT model_id, triangle_id
    FROM edges
    WHERE edge[1] <> edge[2]
    QUALIFY row_number() OVER (PARTITION BY model_id, edge ORDER BY area DESC, triangle_id) > 2
)
SELECT model_id, triangle_id, v0, v1, v2
FROM faces
ANTI JOIN surplus USING (model_id, triangle_id)
