-- Each point's colour in the three schemes, and whether it is an extreme on the scheme's axis.
WITH schemes AS (
    SELECT model_id,
           vertex_id,
           unnest(['height', 'x_ramp', 'z_ramp']) AS scheme,
           unnest([z, x, z]) AS coordinate,
           unnest([0.3, 0.2, 0])::DOUBLE AS g
    FROM mesh_vertices
),
measured AS (
    SELECT *,
           coordinate - min(coordinate) OVER ramp AS rise,
           max(coordinate) OVER ramp - min(coordinate) OVER ramp AS span
    FROM schemes
    WINDOW ramp AS (PARTITION BY model_id, scheme)
)
SELECT model_id,
       vertex_id,
       scheme,
       CASE WHEN scheme <> 'height' THEN rise / (span + 1e-9) WHEN span > 0 THEN rise / span ELSE 0.5 END AS r,
       g,
       1 - r AS b,
       row_number() OVER (PARTITION BY model_id, scheme ORDER BY coordinate, vertex_id) = 1 AS is_lowest,
       row_number() OVER (PARTITION BY model_id, scheme ORDER BY coordinate DESC, vertex_id) = 1 AS is_highest
FROM measured
