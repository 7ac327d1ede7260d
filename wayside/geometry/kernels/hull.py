"""Randomized incremental convex hull of a single task's points (Clarkson and Shor, 1989).

Random insertion order gives O(n log n) expected time for any shape, including cylinders.
Orientation tests fall back to exact integer arithmetic when the floating-point result is inconclusive.
Meshes contain many coplanar points, and separate tasks must classify all of them consistently.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from operator import mul, not_

import numpy as np

Face = tuple[int, int, int]

# Signed heights within this fraction of the largest absolute coordinate are recomputed exactly.
ROUNDING_TOLERANCE = 1e-14

# Up to this many points, the exact test is faster than setting up NumPy arrays.
SMALL_INPUT_THRESHOLD = 32


def to_exact_integers(points: np.ndarray) -> np.ndarray:
    """Convert coordinates losslessly to Python integers, all scaled by the same power of two."""
    fractions, exponents = np.frexp(points)
    mantissas = (fractions * 2**53).astype(np.int64).astype(object)
    return mantissas << (exponents - exponents.min()).astype(object)


def normal(corners: Sequence[Sequence[int]]) -> tuple[int, int, int]:
    """Return the exact normal of a triangle, given its corners as rows."""
    (x0, y0, z0), (x1, y1, z1), (x2, y2, z2) = corners
    ax = x1 - x0
    ay = y1 - y0
    az = z1 - z0
    bx = x2 - x0
    by = y2 - y0
    bz = z2 - z0
    return ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx


def find_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Return the indices of the hull's extreme points. The hull may degenerate to a polygon, a line or a point."""
    exact_points = to_exact_integers(points)
    simplex = _find_initial_simplex(exact_points)
    if len(simplex) < 3:
        return np.array(simplex)
    if len(simplex) == 3:
        # The points are coplanar: add an apex to form a pyramid, whose base has the same vertices as their hull.
        apex = points[simplex[0]].copy()
        apex[np.abs(np.array(normal(exact_points[simplex]), object)).argmax()] += (
            2 * np.abs(points).max()
        )
        return find_hull_vertices(np.vstack([points, apex]))[:-1]
    return _IncrementalHull(points, exact_points, simplex).true_corners()


def faces(points: np.ndarray) -> dict[Face, tuple[int, int, int]]:
    """Return the hull's outward-wound triangles with their exact normals. Empty if the hull has zero volume."""
    exact_points = to_exact_integers(points)
    simplex = _find_initial_simplex(exact_points)
    if len(simplex) < 4:
        return {}
    hull = _IncrementalHull(points, exact_points, simplex)
    vertices = hull.true_corners()
    if len(hull.planes) == 2 * len(vertices) - 4:
        return {face: plane.normal for face, plane in hull.planes.items()}
    # Rebuild without vertices that lie inside an edge or face. Another task might omit them, leaving a crack.
    return {
        tuple(vertices[list(face)]): face_normal
        for face, face_normal in faces(points[vertices]).items()
    }


def _find_initial_simplex(exact_points: np.ndarray) -> list[int]:
    """Return the indices of up to four points that span as many dimensions as the full point set."""
    rows = exact_points.tolist()
    first = rows.index(min(rows))
    second = rows.index(max(rows))
    if first == second:
        return [first]
    offsets = exact_points - exact_points[first]
    cross_products = np.cross(offsets, offsets[second])
    third = int(np.abs(cross_products).sum(axis=1).argmax())
    if not cross_products[third].any():
        return [first, second]
    heights = offsets @ cross_products[third]
    fourth = int(np.abs(heights).argmax())
    if heights[fourth] == 0:
        return [first, second, third]
    return (
        [first, second, third, fourth]
        if heights[fourth] > 0
        else [first, third, second, fourth]
    )


@dataclass(slots=True)
class _Plane:
    normal: tuple[int, int, int]
    level: int

    def is_below(self, point: list[int]) -> bool:
        return (
            self.normal[0] * point[0]
            + self.normal[1] * point[1]
            + self.normal[2] * point[2]
            > self.level
        )


class _IncrementalHull:
    """Builds a hull from a tetrahedron. Each outside point stays in one face's conflict list until it is inserted."""

    def __init__(
        self, points: np.ndarray, exact_points: np.ndarray, simplex: list[int]
    ):
        self.planes: dict[Face, _Plane] = {}
        self._points = points
        self._integers = exact_points
        self._rows = exact_points.tolist()
        self._doubt = ROUNDING_TOLERANCE * np.abs(points).max()
        self._face_along: dict[tuple[int, int], Face] = {}
        self._outside: dict[Face, list[int]] = {}
        self._turns = np.random.default_rng(0).permutation(len(points)).tolist()
        self._queue: list[tuple[int, int, Face]] = []

        a, b, c, d = simplex
        self._add(
            [(a, b, c), (b, a, d), (c, b, d), (a, c, d)], list(range(len(points)))
        )
        while self._queue:
            _, apex, face = heapq.heappop(self._queue)
            if face in self._outside:
                self._extend(face, apex)

    def true_corners(self) -> np.ndarray:
        """Return the vertices where at least three distinct planes meet."""
        normals_by_vertex = defaultdict(set)
        for face, plane in self.planes.items():
            divisor = math.gcd(*plane.normal)
            reduced_normal = tuple(component // divisor for component in plane.normal)
            for vertex in face:
                normals_by_vertex[vertex].add(reduced_normal)
        return np.array(
            sorted(
                vertex
                for vertex, normals in normals_by_vertex.items()
                if len(normals) >= 3
            )
        )

    def _extend(self, start_face: Face, apex: int) -> None:
        """Replace the faces visible from the apex with new faces that connect it to the horizon."""
        visible = {start_face}
        stack = [start_face]
        new_faces = []
        while stack:
            a, b, c = stack.pop()
            for tail, head in ((a, b), (b, c), (c, a)):
                adjacent_face = self._face_along[head, tail]
                if adjacent_face in visible:
                    continue
                if self.planes[adjacent_face].is_below(self._rows[apex]):
                    visible.add(adjacent_face)
                    stack.append(adjacent_face)
                else:
                    new_faces.append((tail, head, apex))
        unassigned_points = [
            point
            for face in visible
            for point in self._outside.pop(face, ())
            if point != apex
        ]
        for face in visible:
            del self.planes[face]
        self._add(new_faces, unassigned_points)

    def _add(self, new_faces: list[Face], candidates: list[int]) -> None:
        """Add faces and assign each candidate point to the first face it lies outside of."""
        rows = self._rows
        for face in new_faces:
            a, b, c = face
            face_normal = normal([rows[a], rows[b], rows[c]])
            self.planes[face] = _Plane(face_normal, sum(map(mul, face_normal, rows[a])))
            self._face_along[a, b] = self._face_along[b, c] = self._face_along[c, a] = (
                face
            )
            if candidates and any(is_outside := self._lie_outside(candidates, face)):
                outside_points = self._outside[face] = list(
                    compress(candidates, is_outside)
                )
                next_point = min(outside_points, key=self._turns.__getitem__)
                heapq.heappush(self._queue, (self._turns[next_point], next_point, face))
                candidates = list(compress(candidates, map(not_, is_outside)))

    def _lie_outside(self, candidates: list[int], face: Face) -> list[bool]:
        plane = self.planes[face]
        if len(candidates) <= SMALL_INPUT_THRESHOLD:
            return [plane.is_below(self._rows[point]) for point in candidates]
        max_component = max(map(abs, plane.normal))
        offsets = self._points.take(candidates, axis=0) - self._points[face[0]]
        heights = offsets @ [component / max_component for component in plane.normal]
        is_outside = (heights > self._doubt).tolist()
        for index in np.flatnonzero(np.abs(heights) <= self._doubt).tolist():
            is_outside[index] = plane.is_below(self._rows[candidates[index]])
        return is_outside
