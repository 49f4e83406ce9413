"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

The SQL is independent of the Spark code, and the tests compare their results. A file may select
from other files by name; it declares these dependencies in a `-- uses:` line.
"""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    subfolders = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subfolder in subfolders
        for file in subfolder.iterdir()
        if file.name.endswith(".sql")
    }


def _iter_dependencies(name: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            yield from _iter_dependencies(dependency)
            yield dependency


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies as CTEs."""
    cte_names = dict.fromkeys([*_iter_dependencies(name), name])
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
