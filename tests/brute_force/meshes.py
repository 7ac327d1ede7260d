"""Reference mesh and point-cloud operations, computed per model with dictionaries and exhaustive distance search."""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class Model:
    vertices: dict[int, np.ndarray] = field(default_factory=dict)
    triangles: dict[int, tuple[int, int, int]] = field(default_factory=dict)
    densities: dict[int, float] = field(default_factory=dict)

    def keeping(self, vertex_ids) -> "Model":
        vertex_ids = set(vertex_ids)
        triangles = {
            key: corners
            for key, corners in self.triangles.items()
            if vertex_ids.issuperset(corners)
        }
        return Model(
            {key: self.vertices[key] for key in sorted(vertex_ids)},
            triangles,
            self.densities,
        )

    def positions(self) -> np.ndarray:
        return np.array(list(self.vertices.values()))

    def corner_positions(self) -> np.ndarray:
        return np.array(
            [
                [self.vertices[key] for key in corners]
                for corners in self.triangles.values()
            ]
        )

    def cross(self, corners: tuple[int, int, int]) -> np.ndarray:
        a, b, c = (self.vertices[key] for key in corners)
        return np.cross(b - a, c - a)

    def area(self) -> float:
        return sum(
            np.linalg.norm(self.cross(corners)) / 2
            for corners in self.triangles.values()
        )

    def volume(self) -> float:
        centroid = self.positions().mean(axis=0)
        return sum(
            self.cross(face) @ (self.vertices[face[0]] - centroid) / 6
            for face in self.triangles.values()
        )

    def is_closed(self) -> bool:
        """Return whether every edge is traversed exactly once in each direction."""
        half_edges = Counter(
            edge
            for a, b, c in self.triangles.values()
            for edge in ((a, b), (b, c), (c, a))
        )
        return all(
            count == 1 and half_edges[b, a] == 1 for (a, b), count in half_edges.items()
        )


def build_models(vertices: list[dict], triangles: list[dict] = ()) -> dict[str, Model]:
    """Build models from vertex and triangle rows, dropping triangles that reference a missing vertex."""
    models = defaultdict(Model)
    for row in sorted(vertices, key=lambda row: row["vertex_id"]):
        models[row["model_id"]].vertices[row["vertex_id"]] = np.array(
            [row["x"], row["y"], row["z"]], float
        )
        if row.get("density") is not None and math.isfinite(row["density"]):
            models[row["model_id"]].densities[row["vertex_id"]] = row["density"]
    for row in sorted(triangles, key=lambda row: row["triangle_id"]):
        models[row["model_id"]].triangles[row["triangle_id"]] = (
            row["v0"],
            row["v1"],
            row["v2"],
        )
    return {
        model_id: model.keeping(model.vertices)
        for model_id, model in models.items()
        if model.vertices
    }


def smooth_model(model: Model, iterations: int = 5) -> Model:
    neighbours = defaultdict(set)
    for corners in model.triangles.values():
        for corner in corners:
            neighbours[corner] |= set(corners) - {corner}
    positions = model.vertices
    for factor in (0.5, -0.53) * iterations:
        smoothed = dict(positions)
        for key, neighbour_ids in neighbours.items():
            if neighbour_ids:
                neighbour_positions = np.array(
                    [positions[neighbour_id] for neighbour_id in neighbour_ids]
                )
                weights = 1 / (
                    np.linalg.norm(neighbour_positions - positions[key], axis=1) + 1e-12
                )
                smoothed[key] = positions[key] + factor * (
                    weights @ neighbour_positions / weights.sum() - positions[key]
                )
        positions = smoothed
    return Model(positions, model.triangles)


def clean_model(model: Model, design: Model | None) -> Model:
    if model.densities:
        threshold = np.quantile(list(model.densities.values()), 0.05)
        model = model.keeping(
            key for key, density in model.densities.items() if density > threshold
        )
    model = model.keeping(
        corner for corners in model.triangles.values() for corner in corners
    )
    if design:
        mean = design.positions().mean(axis=0)
        low, high = (
            mean + 1.05 * (bound(design.positions(), axis=0) - mean)
            for bound in (np.min, np.max)
        )
        model = model.keeping(
            key
            for key, pos in model.vertices.items()
            if all(low <= pos) and all(pos <= high)
        )

    unique_triangles, unique_vertices = {}, {}
    for key, (a, b, c) in model.triangles.items():
        if len({a, b, c}) == 3:
            unique_triangles.setdefault(min((a, b, c), (b, c, a), (c, a, b)), key)
    welded_ids = {
        key: unique_vertices.setdefault(tuple(pos), key)
        for key, pos in model.vertices.items()
    }
    triangles = {
        key: tuple(welded_ids[corner] for corner in model.triangles[key])
        for key in unique_triangles.values()
    }

    triangles_by_edge = defaultdict(list)
    for key, corners in triangles.items():
        for edge in combinations(sorted(set(corners)), 2):
            triangles_by_edge[edge].append(
                (-round(float(np.linalg.norm(model.cross(corners))) / 2, 9), key)
            )
    non_manifold_ids = {
        key
        for adjacent in triangles_by_edge.values()
        for _, key in sorted(adjacent)[2:]
    }
    valid_triangles = {
        key: corners
        for key, corners in triangles.items()
        if key not in non_manifold_ids
    }
    return smooth_model(
        Model(model.vertices, valid_triangles).keeping(unique_vertices.values())
    )


def build_vertex_rows(model_id: str, model: Model) -> list[tuple]:
    """Return one row per vertex: model id, old id, new id, position, normal and triangle count."""
    normal_sums = defaultdict(lambda: np.zeros(3))
    triangle_counts = Counter()
    for corners in model.triangles.values():
        for corner in set(corners):
            normal_sums[corner] += model.cross(corners)
            triangle_counts[corner] += 1
    rows = []
    for new_id, (old_id, pos) in enumerate(model.vertices.items()):
        magnitude = np.linalg.norm(normal_sums[old_id])
        normal = (
            (normal_sums[old_id] / magnitude).tolist()
            if magnitude >= 1e-12
            else [0.0, 0.0, 1.0]
        )
        rows.append(
            (model_id, old_id, new_id, *pos.tolist(), *normal, triangle_counts[old_id])
        )
    return rows


def find_nearest_neighbours(
    positions: np.ndarray, k: int, radius: float = math.inf
) -> list[np.ndarray]:
    """Return the indexes of each point's `k` nearest neighbours within `radius`, nearest first."""
    neighbours = []
    for position in positions:
        squared_distances = ((positions - position) ** 2).sum(axis=1)
        nearest = squared_distances.argsort(kind="stable")[:k]
        neighbours.append(nearest[np.sqrt(squared_distances[nearest]) < radius])
    return neighbours


def minimum_spanning_forest(
    n_nodes: int, edges: list[tuple[float, int, int]]
) -> tuple[float, list[int]]:
    """Run Kruskal's algorithm and return the forest's total weight and each node's component label."""
    parents, total_weight = list(range(n_nodes)), 0.0

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for weight, u, v in sorted(edges):
        if find(u) != find(v):
            parents[find(u)] = find(v)
            total_weight += weight
    return total_weight, [find(node) for node in range(n_nodes)]


def kth_nearest_distances(
    queries: np.ndarray, points: np.ndarray, rank: int
) -> np.ndarray:
    """Return each query's distance to its k-th nearest point, where k is the zero-based `rank`."""
    queries = queries - points[0]
    points = points - points[0]
    batch_results = []
    for batch in np.array_split(queries, max(len(queries) // 250, 1)):
        squared_distances = (
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ points.T
            + (points**2).sum(axis=1)
        )
        batch_results.append(np.partition(squared_distances, rank, axis=1)[:, rank])
    return np.sqrt(np.concatenate(batch_results).clip(0))


def parse_obj_elements(file: dict) -> list[tuple]:
    """Parse an OBJ file into vertex and triangle rows. An invalid file yields no rows."""
    lines = [line.split() for line in file["content"].split("\n")]
    try:
        vertices = [
            [float(tokens[i]) for i in (1, 2, 3)]
            for tokens in lines
            if tokens[:1] == ["v"]
        ]
        faces = [
            [int(token.split("/")[0]) - 1 for token in tokens[1:]]
            for tokens in lines
            if tokens[:1] == ["f"]
        ]
    except (ValueError, IndexError):
        return []
    faces_are_valid = all(
        len(face) == 3 and 0 <= min(face) and max(face) < len(vertices)
        for face in faces
    )
    if not (vertices and np.isfinite(vertices).all() and faces_are_valid):
        return []
    file_id = file["file_id"]
    model_id = file["file_name"].removesuffix(".obj")
    nulls = [None] * 3
    return [
        (file_id, "vertex", i, model_id, *vertex, *nulls)
        for i, vertex in enumerate(vertices)
    ] + [
        (file_id, "triangle", i, model_id, *nulls, *face)
        for i, face in enumerate(faces)
    ]
