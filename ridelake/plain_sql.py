"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in each package's ``sql`` directory. They are written for clarity rather than for
scale, and the tests compare the Spark jobs against them. Surrogate keys with arbitrary values are
omitted. A line ``-- uses: a, b`` lets a statement read the results of ``a.sql`` and ``b.sql``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies expanded."""
    return expand_dependencies(_read_sql(name))


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(body: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(body)).replace(",", " ").split():
            if name not in dependencies:
                collect_dependencies(_read_sql(name))
                dependencies[name] = _read_sql(name)

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _read_sql(name: str) -> str:
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")
