-- What is left once each scan is cropped to its design's box, enlarged by 5% about the design's mean.
WITH coordinates AS (
    SELECT model_id, vertex_id, unnest(['x', 'y', 'z']) AS axis, unnest([x, y, z]) AS coordinate
    FROM mesh_vertices
),
limits AS (
    SELECT model_id || '-scan' AS scan_id,
           axis,
           favg(coordinate) AS middle,
           middle + 1.05 * (min(coordinate) - middle) AS low,
           middle + 1.05 * (max(coordinate) - middle) AS high
    FROM coordinates
    GROUP BY model_id, axis
),
kept AS (
    SELECT model_id, vertex_id, vertex_id AS survivor
    FROM coordinates
    LEFT JOIN limits ON scan_id = model_id AND limits.axis = coordinates.axis
    GROUP BY model_id, vertex_id
    HAVING bool_and(scan_id IS NULL OR coordinate BETWEEN low AND high)
)
SELECT * FROM ${id_changes}
