-- Old and new ids of vertices and triangles. The surrounding statement defines `kept`: each vertex that
-- triangles may still name, with the `survivor` that stands for it.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY model_id ORDER BY survivor) - 1 AS new_id
    FROM kept
)
SELECT model_id, 'vertex' AS kind, vertex_id AS old_id, new_id, NULL AS v0, NULL AS v1, NULL AS v2
FROM numbered
WHERE vertex_id = survivor
UNION ALL
SELECT model_id,
       'triangle',
       triangle_id,
       row_number() OVER (PARTITION BY model_id ORDER BY triangle_id) - 1,
       max(new_id) FILTER (corner = 0),
       max(new_id) FILTER (corner = 1),
       max(new_id) FILTER (corner = 2)
FROM ${triangle_corners}
JOIN numbered USING (model_id, vertex_id)
GROUP BY model_id, triangle_id
HAVING count(*) = 3
