-- Counts, box, centre and mean of each model.
SELECT model_id,
       count(*) AS vertex_count,
       (SELECT count(*) FROM mesh_triangles WHERE model_id = mesh_vertices.model_id) AS triangle_count,
       count(r + g + b) = count(*) AS has_colors,
       min(x) AS min_x, min(y) AS min_y, min(z) AS min_z,
       max(x) AS max_x, max(y) AS max_y, max(z) AS max_z,
       (min_x + max_x) / 2 AS center_x, (min_y + max_y) / 2 AS center_y, (min_z + max_z) / 2 AS center_z,
       avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       greatest(max_x - min_x, max_y - min_y, max_z - min_z) AS max_extent,
       sqrt((max_x - min_x) ** 2 + (max_y - min_y) ** 2 + (max_z - min_z) ** 2) AS diagonal
FROM mesh_vertices
GROUP BY model_id
