"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark jobs.

Each package keeps its statements in `sql/<result name>.sql`. They read the input tables by name, may
select from one another by file name, and may call the `read_` macros below on a column.
`recomputed(name)` inlines a statement as a subquery, so common table expressions can shadow its input tables.
"""

import re
from functools import cache
from pathlib import Path

_INTEGER_CAST_TEMPLATE = "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({0}, ' ') AS %s) END"
_SQL_MACROS = {
    "read_bigint": _INTEGER_CAST_TEMPLATE % "BIGINT",
    "read_int": _INTEGER_CAST_TEMPLATE % "INTEGER",
    "read_date": (
        "CASE WHEN regexp_full_match({0}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim({0}, ' ') >= '0001'"
        " THEN try_cast(trim({0}, ' ') AS DATE) END"
    ),
    "read_time": (
        "CASE WHEN regexp_full_match({0}, ' *([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])? *')"
        " THEN left(trim({0}, ' ') || ':00', 8) END"
    ),
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named SQL as a single statement that depends only on the input tables."""
    return expand_sql(_load_statements()[name])


def expand_sql(sql: str) -> str:
    """Prepend the statements that `sql` depends on as CTEs, and expand the macros."""
    dependencies = _resolve_dependencies(sql)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{_load_statements()[name]})" for name in dependencies
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    sql = re.sub(
        r"\brecomputed\((\w+)\)", lambda match: f"({statement(match[1])})", sql
    )
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        macro_pattern, lambda match: _SQL_MACROS[match[1]].format(match[2]), sql
    )


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the statements that `sql` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if has_statement(name)
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )
