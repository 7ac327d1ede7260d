"""Three-dimensional vectors whose components are columns."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sqrt

AXES = ("x", "y", "z")


@dataclass(frozen=True)
class Vector:
    """Components stay separate columns, which keeps the arithmetic in generated code.

    Column names are given as a pattern in which `{}` stands for the axis: `n{}` means nx, ny and nz.
    """

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(cls, pattern: str = "{}") -> "Vector":
        return cls(*(col(pattern.format(axis)) for axis in AXES))

    @classmethod
    def constant(cls, x: float, y: float, z: float) -> "Vector":
        return cls(lit(float(x)), lit(float(y)), lit(float(z)))

    def named(self, pattern: str = "{}") -> dict[str, Column]:
        """The components by column name, as `withColumns` takes them."""
        return {pattern.format(axis): component for axis, component in zip(AXES, self)}

    def aliased(self, pattern: str = "{}") -> list[Column]:
        """The components under column names, as `select` and `agg` take them."""
        return [
            component.alias(name) for name, component in self.named(pattern).items()
        ]

    def map(self, function: Callable[[Column], Column]) -> "Vector":
        return Vector(*(function(component) for component in self))

    def dot(self, other: "Vector") -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: "Vector") -> "Vector":
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return sqrt(self.dot(self))

    def __iter__(self) -> Iterator[Column]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: "Vector") -> "Vector":
        return Vector(*(mine + theirs for mine, theirs in zip(self, other)))

    def __sub__(self, other: "Vector") -> "Vector":
        return Vector(*(mine - theirs for mine, theirs in zip(self, other)))

    def __mul__(self, factor: Column | float) -> "Vector":
        return self.map(lambda component: component * factor)

    def __truediv__(self, divisor: Column | float) -> "Vector":
        return self.map(lambda component: component / divisor)
