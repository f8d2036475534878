"""Reference queries in plain DuckDB SQL. The tests compare each job's output with that of its query.

A query refers to the input tables by name. It may also depend on other queries, which it declares in
`-- uses:` lines.
"""

import re
from importlib.resources import files


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the query's transitive dependencies in topological order, followed by its own name."""
    uses_lines = re.findall(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    dependencies = [
        dep
        for line in uses_lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_query(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies included as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
