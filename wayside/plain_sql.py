"""Reference SQL implementations of the jobs, which the tests compare with the Spark versions.

The statements use the DuckDB dialect and live in an `sql` folder next to their job. They favour
obvious correctness over speed, using the pairwise joins and whole-group windows that the jobs avoid.
A statement can include another as a subquery with `${its_name}`.
"""

from functools import cache
from pathlib import Path
from string import Template


def list_statements() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load a SQL statement by name, recursively inlining the statements it references."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: f"(\n{load_statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
