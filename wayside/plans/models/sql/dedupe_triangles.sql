-- The first of the proper triangles that are equal up to rotation.
SELECT *
FROM mesh_triangles
WHERE len(list_distinct([v0, v1, v2])) = 3
QUALIFY triangle_id = min(triangle_id) OVER (PARTITION BY model_id, least([v0, v1, v2], [v1, v2, v0], [v2, v0, v1]))
