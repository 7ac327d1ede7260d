-- Every triangle once per corner, with the vertex that it names there.
SELECT *, unnest([0, 1, 2]) AS corner, unnest([v0, v1, v2]) AS vertex_id
FROM mesh_triangles
