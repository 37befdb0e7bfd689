"""Reference implementations of the queries in DuckDB SQL.

Each statement favors clarity over performance and reads its input tables through views of the same
name. The tests compare every query with its reference SQL. ``${name}`` references another statement.
"""

from importlib import resources
from string import Template


def names() -> list[str]:
    """Return the sorted names of all statements, including those used only as subqueries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the named statement with its dependencies recursively inlined as subqueries."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"({statement(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
