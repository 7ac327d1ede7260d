-- The normalised sum of the cross products of each vertex's triangles.
WITH sums AS (
    SELECT model_id,
           vertex_id,
           sum(cross_x) AS sum_x,
           sum(cross_y) AS sum_y,
           sum(cross_z) AS sum_z,
           sqrt(sum_x * sum_x + sum_y * sum_y + sum_z * sum_z) AS size
    FROM (SELECT *, unnest([v0, v1, v2]) AS vertex_id FROM ${sound_faces})
    GROUP BY model_id, vertex_id
    HAVING size >= 1e-12
)
SELECT model_id,
       vertex_id,
       coalesce(sum_x / size, 0) AS nx,
       coalesce(sum_y / size, 0) AS ny,
       coalesce(sum_z / size, 1) AS nz
FROM mesh_vertices
LEFT JOIN sums USING (model_id, vertex_id)
