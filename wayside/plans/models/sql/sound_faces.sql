-- The triangles whose corners all exist, each with the cross product of its first two sides.
WITH located AS (
    SELECT model_id, triangle_id, v0, v1, v2, list({x: x, y: y, z: z} ORDER BY corner) AS p
    FROM ${triangle_corners}
    JOIN mesh_vertices USING (model_id, vertex_id)
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT * EXCLUDE (p),
       (p[2].y - p[1].y) * (p[3].z - p[1].z) - (p[2].z - p[1].z) * (p[3].y - p[1].y) AS cross_x,
       (p[2].z - p[1].z) * (p[3].x - p[1].x) - (p[2].x - p[1].x) * (p[3].z - p[1].z) AS cross_y,
       (p[2].x - p[1].x) * (p[3].y - p[1].y) - (p[2].y - p[1].y) * (p[3].x - p[1].x) AS cross_z
FROM located
