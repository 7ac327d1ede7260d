-- The half of each mesh at or left of its middle.
WITH planes AS (
    SELECT model_id, (min(x) + max(x)) / 2 AS middle, min(x) < middle AND max(x) > middle AS intersects
    FROM mesh_vertices
    GROUP BY model_id
),
kept AS (
    SELECT model_id, vertex_id, vertex_id AS survivor
    FROM mesh_vertices
    JOIN planes USING (model_id)
    WHERE x <= middle
)
SELECT changes.*, intersects
FROM ${id_changes} AS changes
JOIN planes USING (model_id)
