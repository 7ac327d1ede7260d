-- What is left once vertices with equal coordinates are welded.
WITH kept AS (
    SELECT model_id, vertex_id, min(vertex_id) OVER (PARTITION BY model_id, x + 0, y + 0, z + 0) AS survivor
    FROM mesh_vertices
)
SELECT * FROM ${id_changes}
